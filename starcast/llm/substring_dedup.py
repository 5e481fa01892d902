"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array would not fit in one task and is not needed: identical byte windows share
an anchor (`starcast.llm.anchors`), so each key's segments can be sorted independently.

1. Shuffle only the keys. A segment with a unique key has no duplicates, so its bytes are never
   shuffled.
2. Extract the other segments and deduplicate them with a map-side combine, keeping the earliest.
3. Repeatedly split skewed keys, which still have many segments, by the bytes around the anchor.
4. Build a suffix array per key. Identical windows are adjacent in it, and the earliest is recorded
   as a first occurrence (the `fresh` column).

Every other window is a duplicate. Hashes are only used for partitioning and matches are compared
byte for byte, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from starcast.llm.anchors import ANCHOR_BYTES, build_segments
from starcast.llm.arrays import (
    Batches,
    binary_array,
    limit_batch_bytes,
    flatten_bytes,
    chunk_slices,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    sums,
    flatten_lists,
)
from starcast.llm.corpus import semi_join, anti_join, materialize_compact, select_texts
from starcast.llm.suffix_array import build_suffix_arrays
from starcast.operators.joins import union_all
from starcast.sources.workspace import Scratch

WINDOW = 100

# Maximum segments per suffix array, and the number of bands a key is split into if it has more.
GROUP_SEGMENTS = 64
BANDS = 8

BATCH_BYTES = 2**21
SORT_BYTES = 2**20

# A `run` is up to `window` - 1 consecutive windows, encoded as `start * window + count`.
RUNS = "doc_id long, run long"
SEGMENTS = "key long, doc_id long, start long, lead long, data binary"
RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """Remove duplicate substrings and return `(doc_id, n_bytes, spans, kept)` for every document.

    Text is processed as UTF-8 bytes. A byte is removed if it lies in a `window`-byte substring that
    also starts earlier, either in a document with a lower `doc_id` or at a lower offset in the same
    one, so the first occurrence is retained. `spans` holds the maximal removed ranges
    `(start, end)`. `kept` is the remaining text, as binary because a span may split a character.

    Texts are searched in full. Nothing is removed from one that is null, empty or shorter than
    `window`. Rows with a null `doc_id` are skipped, a duplicate `doc_id` is processed once, other
    columns are ignored, and empty input returns no rows.
    """
    if window < ANCHOR_BYTES:
        raise ValueError(f"window must be at least {ANCHOR_BYTES} bytes, not {window}.")
    corpus = select_texts(docs)
    with Scratch() as scratch:
        segment_keys = corpus.mapInArrow(
            partial(_list_segments, window), f"key long, {RUNS}"
        )
        key_counts = segment_keys.groupBy("key").agg(
            count("*").alias("n"), *map(_any_value, ("doc_id", "run"))
        )
        unique_runs = materialize_compact(
            _collect_runs_by_document(key_counts.where(col("n") == 1))
        )

        annotated_docs = corpus.join(unique_runs, "doc_id", "left")
        shared_segments = annotated_docs.mapInArrow(
            partial(_extract_shared_segments, window), SEGMENTS
        )
        earliest_runs = _collect_runs_by_document(
            _find_first_occurrences(shared_segments, window, group_segments)
        )

        runs_by_doc = unique_runs.unionByName(earliest_runs).groupBy("doc_id")
        first_occurrences = materialize_compact(
            runs_by_doc.agg(flatten(collect_list("fresh")).alias("fresh"))
        )
        scratch.keep(first_occurrences)
    return corpus.join(first_occurrences, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, window), RESULT
    )


def _any_value(column: str) -> Column:
    return F.min(column).alias(column)


def _collect_runs_by_document(runs_df: DataFrame) -> DataFrame:
    return runs_df.groupBy("doc_id").agg(collect_list("run").alias("fresh"))


def _find_first_occurrences(
    segments: DataFrame, window: int, group_segments: int
) -> DataFrame:
    """Return the first occurrence of each distinct window in `segments`, as `RUNS` rows."""
    results = []
    with Scratch() as scratch:
        segments = materialize_compact(segments)
        for width in _band_widths(window):
            deduped = materialize_compact(_deduplicate_segments(segments))
            scratch.keep(deduped, *results)
            key_counts = deduped.groupBy("key").count()
            skewed_keys = materialize_compact(
                key_counts.where(col("count") > group_segments).select("key")
            )
            if width is None or skewed_keys.isEmpty():
                results.append(materialize_compact(_search_groups(deduped, window)))
                break
            results.append(
                materialize_compact(
                    _search_groups(anti_join(deduped, skewed_keys), window)
                )
            )
            segments = _split_into_bands(semi_join(deduped, skewed_keys), width, window)
        return scratch.result(union_all(results))


def _band_widths(window: int) -> Iterator[int | None]:
    """Yield decreasing band widths, then None. At width 1 a key is a full window and cannot split."""
    width = window - ANCHOR_BYTES + 1
    while width > 1:
        width = max(width // BANDS, 1)
        yield width
    yield None


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first = F.min(struct("doc_id", "start", "lead")).alias("first")
    return segments.groupBy("key", "data").agg(first).select("key", "first.*", "data")


def _split_into_bands(segments: DataFrame, width: int, window: int) -> DataFrame:
    """Split each segment's windows into bands by `lead`, the anchor's offset within the window.

    Each band covers `width` offsets, and identical windows fall into the same band. All windows in
    a band share a core of `window - width + 1` bytes around the anchor, which forms the new key.
    """
    lead, band = col("lead"), col("band")
    last_lead = lead - (F.length("data") - window)
    bands = sequence(floor(last_lead / width), floor(lead / width))
    band_offset = lead - least(lead, band * width + width - 1)
    length = lead - greatest(last_lead, band * width) - band_offset + window

    def slice_data(start: Column, size: Column) -> Column:
        return substring("data", (start + 1).cast("int"), size.cast("int"))

    core = slice_data(lead - band * width, lit(window - width + 1))
    return segments.withColumn("band", explode(bands)).select(
        xxhash64(band, core).alias("key"),
        "doc_id",
        (col("start") + band_offset).alias("start"),
        (lead - band_offset).alias("lead"),
        slice_data(band_offset, length).alias("data"),
    )


def _search_groups(segments: DataFrame, window: int) -> DataFrame:
    """Find first occurrences per key, batching by group size since similar sizes sort in similar steps."""
    sorted_segments = sort_array(collect_list(struct("doc_id", "start", "data"))).alias(
        "segments"
    )
    groups = segments.groupBy("key").agg(sorted_segments).select("segments")
    sorted_groups = groups.sortWithinPartitions(F.size("segments"))
    return sorted_groups.mapInArrow(partial(_first_occurrence_runs, window), RUNS)


def _list_segments(window: int, batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
        data, lengths = flatten_bytes(batch["text"])
        segments = build_segments(data, lengths, window)
        start = segments.position - lengths_to_offsets(lengths)[segments.text]
        doc_id = batch["doc_id"].take(segments.text)
        run = start * window + segments.windows
        yield pa.record_batch({"key": segments.key, "doc_id": doc_id, "run": run})


def _extract_shared_segments(window: int, batches: Batches) -> Batches:
    """Yield the segments that are not listed in the `fresh` column, with their bytes."""
    for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
        data, lengths = flatten_bytes(batch["text"])
        offsets = lengths_to_offsets(lengths)
        segments = build_segments(data, lengths, window)
        unique_starts, _ = _decode_runs(batch, offsets, window)
        shared_idx = np.flatnonzero(
            ~np.isin(segments.position, unique_starts, kind="table")
        )

        sizes = segments.windows + window - 1
        for chunk in chunk_slices(sizes[shared_idx], BATCH_BYTES):
            doc_idx, position, _, lead, key = (
                column[shared_idx[chunk]] for column in segments
            )
            chunk_sizes = sizes[shared_idx[chunk]]
            location = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": position - offsets[doc_idx],
            }
            content = binary_array(
                data[concat_ranges(position, chunk_sizes)], chunk_sizes
            )
            yield pa.record_batch(
                {"key": key, **location, "lead": lead, "data": content}
            )


def _first_occurrence_runs(window: int, batches: Batches) -> Batches:
    """Yield the first occurrence of each window within its segment group, as `RUNS` batches."""
    for batch in batches:
        groups = batch["segments"]
        is_singleton = pc.equal(groups.value_lengths(), 1)
        singletons = groups.filter(is_singleton).flatten()
        counts = pc.binary_length(singletons.field("data")).to_numpy() - window + 1
        yield _encode_runs(singletons, np.arange(len(singletons)), 0, counts, window)

        groups = groups.filter(pc.invert(is_singleton))
        sizes = pc.binary_length(groups.flatten().field("data")).to_numpy()
        sizes = sums(sizes, groups.value_lengths().to_numpy())
        for chunk in chunk_slices(sizes, SORT_BYTES):
            yield _search_segment_groups(groups[chunk].flatten(), sizes[chunk], window)


def _search_segment_groups(
    segments: pa.StructArray, group_bytes: np.ndarray, window: int
) -> pa.RecordBatch:
    data, lengths = flatten_bytes(segments.field("data"))
    offsets = lengths_to_offsets(lengths)
    byte_to_segment = parent_indices(lengths)
    suffixes = build_suffix_arrays(data, group_bytes)
    suffixes = suffixes[suffixes + window <= offsets[1:][byte_to_segment[suffixes]]]

    # A group's segments are sorted by (doc_id, start), so the leftmost occurrence is the earliest.
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    run_starts, _ = runs(windows[suffixes])
    first_positions = np.sort(np.minimum.reduceat(suffixes, run_starts))

    run_starts, counts = runs(first_positions - np.arange(len(first_positions)))
    segment_idx = byte_to_segment[first_positions[run_starts]]
    return _encode_runs(
        segments,
        segment_idx,
        first_positions[run_starts] - offsets[segment_idx],
        counts,
        window,
    )


def _encode_runs(
    segments: pa.StructArray,
    segment_idx: np.ndarray,
    run_offsets: np.ndarray | int,
    counts: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    starts = segments.field("start").to_numpy()[segment_idx] + run_offsets
    doc_id = segments.field("doc_id").take(segment_idx)
    return pa.record_batch({"doc_id": doc_id, "run": starts * window + counts})


def _decode_runs(
    batch: pa.RecordBatch, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the runs in the `fresh` column into batch-level byte offsets and window counts."""
    packed, runs_per_doc = flatten_lists(batch["fresh"])
    starts, counts = np.divmod(packed, window)
    return starts + offsets[:-1].repeat(runs_per_doc), counts


def _remove_repeated_spans(window: int, batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
        data, lengths = flatten_bytes(batch["text"])
        offsets = lengths_to_offsets(lengths)
        starts, counts = _decode_runs(batch, offsets, window)

        # Duplicates start in the gaps between first-occurrence runs and text tails, where no window fits.
        tail_starts = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        gap_starts = np.sort(np.concatenate([starts + counts, offsets]))[:-1]
        gap_stops = np.sort(np.concatenate([starts, tail_starts]))
        is_nonempty = gap_starts < gap_stops
        begin = gap_starts[is_nonempty]
        end = gap_stops[is_nonempty] + window - 1

        doc_idx = np.searchsorted(offsets, begin, "right") - 1
        is_boundary = np.ones(len(begin) + 1, bool)
        is_boundary[1:-1] = (begin[1:] > end[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        begin = begin[is_boundary[:-1]]
        doc_idx = doc_idx[is_boundary[:-1]]
        end = end[is_boundary[1:]]

        n_spans = np.bincount(doc_idx, minlength=len(lengths))
        bounds = pa.record_batch(
            {"start": begin - offsets[doc_idx], "end": end - offsets[doc_idx]}
        )
        retained_bytes = np.delete(data, concat_ranges(begin, end - begin))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": lengths,
                "spans": list_array(bounds.to_struct_array(), n_spans),
                "kept": binary_array(
                    retained_bytes, lengths - sums(end - begin, n_spans)
                ),
            }
        )
