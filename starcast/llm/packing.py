"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Documents are split into chunks no longer than a sequence, and the chunks are hash-partitioned into
pools of bounded size. Within a pool, each sequence starts with the longest remaining chunk, and a
subset-sum search over the remaining lengths fills it as fully as possible. If the slack still
exceeds the tolerance, one more chunk is split to fill the gap and its remainder returns to the
pool. Packing uses only chunk lengths, and the result is independent of the input partitioning.
"""

import math
from bisect import bisect_right, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    substring,
    when,
    xxhash64,
)

from starcast.llm.corpus import materialize_compact
from starcast.llm.tokenizing import ID_TYPE, tokenize
from starcast.operators.joins import lookup, repartition_by_keys
from starcast.operators.ordering import add_running_total
from starcast.sources.workspace import Scratch

CONTEXT_LENGTH = 4096

# Average number of chunks per pool. Each pool leaves about one sequence partially filled.
PIECES_PER_POOL = 8192

# Up to this fraction of a sequence is left empty rather than filled by splitting a chunk.
MAX_SLACK_FRACTION = 1 / 256

# A placement maps the part of a chunk starting at token `skip` to a sequence and an offset.
PLACEMENT_COLUMNS = [
    "doc_id",
    "start",
    "pool",
    "skip",
    "part_length",
    "sequence_id",
    "offset",
]


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most `window` tokens.

    Returns `(doc_id, start, length, doc_tokens, ids)`. Each document is tokenized in full and ends
    with `end_id`, so a null or empty text gives one chunk of length 1. Rows with a null `doc_id`
    are dropped, duplicate IDs count once, and other columns are ignored.
    """
    num_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    chunk_starts = explode(F.sequence(lit(0), num_tokens - 1, lit(window))).alias(
        "start"
    )
    start = col("start")
    return (
        tokenize(docs, tokenizer_path, end_id)
        .select("doc_id", "ids", chunk_starts)
        .select(
            "doc_id",
            "start",
            least(num_tokens - start, lit(window)).alias("length"),
            num_tokens.alias("doc_tokens"),
            _slice_ids(start, lit(window)).alias("ids"),
        )
    )


def pack(
    chunks: DataFrame,
    window: int = CONTEXT_LENGTH,
    pool_pieces: int = PIECES_PER_POOL,
    tolerated_slack: float = MAX_SLACK_FRACTION,
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a dense, zero-based `sequence_id` and an `offset`.

    A split chunk becomes several rows, each with its own `start`, `length` and `ids`. Setting
    `tolerated_slack` to 1 disables splitting. Only `doc_id`, `start` and `length` are required.
    Other columns pass through, except that existing `sequence_id` and `offset` columns are
    overwritten. Chunks of equal length are used in document order. Empty input gives an empty
    result.
    """

    def pack_pool(pool_chunks: pa.Table) -> pa.Table:
        return _place(pool_chunks, window, int(window * tolerated_slack))

    with Scratch() as scratch:
        chunks = materialize_compact(chunks.drop("sequence_id", "offset"))
        num_pools = max(1, math.ceil(chunks.count() / pool_pieces))
        pool = pmod(xxhash64("doc_id", "start"), lit(num_pools)).alias("pool")
        by_pool = repartition_by_keys(
            chunks.select("doc_id", "start", "length", pool), "pool"
        ).groupBy("pool")
        placements = materialize_compact(
            by_pool.applyInArrow(
                pack_pool, ", ".join(f"{n} long" for n in PLACEMENT_COLUMNS)
            )
        )

        sequence_counts = placements.groupBy("pool").agg(
            (F.max("sequence_id") + 1).alias("size")
        )
        running_totals, _ = add_running_total(
            sequence_counts, ["pool"], col("size"), "total"
        )
        global_sequence_id = col("total") - col("size") + col("sequence_id")
        global_placements = lookup(placements, running_totals, ["pool"]).withColumn(
            "sequence_id", global_sequence_id
        )

        skip = global_placements["skip"]
        length = global_placements["part_length"]
        overrides = {
            "start": chunks["start"] + skip,
            "length": length,
            "ids": _slice_ids(skip, length),
        }
        chunk_columns = [
            overrides.get(name, chunks[f"`{name}`"]).alias(name)
            for name in chunks.columns
        ]
        packed = chunks.join(global_placements, ["doc_id", "start"]).select(
            *chunk_columns, "sequence_id", "offset"
        )
        return scratch.result(packed)


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into `(sequence_id, doc_ids, lengths, ids)` rows.

    Sequences are padded to `window` tokens, except those whose length is a power of two, which
    need no padding.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("filled") == 1, col("filled")).otherwise(window).cast("int")
    )
    pad_bytes = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("filled"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(token_ids, padded_length * ID_TYPE.itemsize, pad_bytes).alias("ids"),
        )
    )


def fill_sequences(
    lengths: Iterable[int], window: int, max_slack: float = math.inf
) -> Iterator[list[int]]:
    """Yield the chunk lengths of each sequence, filling it as fully as the remaining chunks allow.

    If the slack exceeds `max_slack`, the shortest remaining length is appended as well. It
    overflows the window, and the excess returns to the pool as a new length.
    """
    remaining = Counter(lengths)
    distinct_lengths = sorted(remaining)
    if (
        distinct_lengths
        and not 1 <= distinct_lengths[0] <= distinct_lengths[-1] <= window
    ):
        raise ValueError(f"Pieces must have 1 to {window} tokens.")

    def consume(length: int, count: int) -> None:
        remaining[length] -= count
        if not remaining[length]:
            del distinct_lengths[bisect_right(distinct_lengths, length) - 1]

    while distinct_lengths:
        longest = distinct_lengths[-1]
        capacity = window - longest
        candidate_lengths = reversed(
            distinct_lengths[: bisect_right(distinct_lengths, capacity)]
        )
        length_counts = (
            (length, remaining[length] - (length == longest))
            for length in candidate_lengths
        )
        pattern = best_subset_sum(length_counts, capacity) + Counter([longest])
        sequence = sorted(pattern.elements(), reverse=True)
        slack = window - sum(sequence)

        # Reuse the pattern: it stays optimal while its lengths are available and nothing is split.
        max_repeats = min(
            remaining[length] // count for length, count in pattern.items()
        )
        repeats = max_repeats if slack <= max_slack else 1
        for length, count in pattern.items():
            consume(length, count * repeats)
        if slack > max_slack and distinct_lengths:
            sequence.append(distinct_lengths[0])
            consume(sequence[-1], 1)
            remaining[sequence[-1] - slack] = 1
            insort(distinct_lengths, sequence[-1] - slack)
        yield from [sequence] * repeats


def best_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Select the multiset with the largest sum up to `capacity` from `(length, count)` pairs.

    Bit `s` of `reachable` is set if the lengths seen so far can sum to `s`. Backtracking through
    the saved states then uses as few copies of the later lengths as possible.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    states = []
    for length, count in length_counts:
        states.append((length, reachable))
        multiplier = 1
        while count and length * min(multiplier, count) <= capacity:
            multiplier = min(multiplier, count)
            reachable |= reachable << length * multiplier & capacity_mask
            count -= multiplier
            multiplier *= 2
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(states):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
        if not total:
            break
    return selected


def _place(chunks: pa.Table, window: int, max_slack: int) -> pa.Table:
    """Pack the chunks of one pool and return their placements as `PLACEMENT_COLUMNS`."""
    pending_by_length = defaultdict(deque)
    for doc_id, start, length, pool in sorted(zip(*chunks.to_pydict().values())):
        pending_by_length[length].append(((doc_id, start, pool), 0))

    placements = []
    lengths = chunks["length"].to_pylist()
    for sequence_id, sequence in enumerate(fill_sequences(lengths, window, max_slack)):
        offset = 0
        for length in sequence:
            (chunk_key, skip), part_length = pending_by_length[length].popleft(), min(
                length, window - offset
            )
            placements.append((*chunk_key, skip, part_length, sequence_id, offset))
            if part_length < length:
                pending_by_length[length - part_length].append(
                    (chunk_key, skip + part_length)
                )
            offset += part_length
    return pa.table(list(map(list, zip(*placements))), PLACEMENT_COLUMNS)


def _slice_ids(token_offset: Column, num_tokens: Column) -> Column:
    start_byte = token_offset * ID_TYPE.itemsize + 1
    num_bytes = num_tokens * ID_TYPE.itemsize
    return substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
