"""Write a tokenized corpus as compact files in document order, and read it back.

Each token id is replaced by its frequency rank, so the most frequent ids take one byte in
`starcast.llm.varbyte`. The output directory contains:

- `shards/`: Parquet files that, in file name order, list the documents by ascending `doc_id`. Each
  row has `doc_id`, `n_tokens`, the `control` and `data` bytes, its `shard`, and its token `offset`
  within that shard. Parquet is only a container format that lets Spark commit a shard exactly once.
- `manifest.json`: the `vocabulary` (ids by rank) and each shard's starting token offset. It is
  written last, so a directory without it is incomplete.
"""

import math
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from starcast.llm import varbyte
from starcast.llm.arrays import (
    Batches,
    binary_array,
    limit_batch_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from starcast.llm.corpus import materialize_compact
from starcast.llm.tokenizing import ID_TYPE, flatten_token_ids, tokenize
from starcast.sources.files import publish_json, read_json, get_size_bytes
from starcast.sources.workspace import Scratch, write_table

CODED = "doc_id long, n_tokens long, control binary, data binary, shard int"
SHARD = f"{CODED}, offset long"

BATCH_BYTES = 2**20

# Approximate maximum size of a shard's compressed token ids.
SHARD_BYTES = 128 * 2**20

# Number of document ids sampled per shard to balance shard sizes.
IDS_PER_SHARD = 64


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to the new directory `path`.

    Writes up to `shards` shards. The default is one per shuffle partition, or more if the average
    shard would otherwise exceed `SHARD_BYTES`.

    A null or empty text produces only `end_id`. Frequency ties are broken by ascending id. Rows
    with a null `doc_id` are skipped, a duplicate `doc_id` is written once, and other columns are
    ignored. Empty input produces a valid directory that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    with Scratch():
        tokens = materialize_compact(tokenize(docs, tokenizer_path, end_id))
        shards = shards or _estimate_shard_count(tokens)
        vocabulary = _ids_by_frequency(tokens)
        encoded = _encode_tokens(
            tokens, vocabulary, _compute_shard_boundaries(tokens, shards)
        )
        sorted_shards = encoded.repartitionById(shards, "shard").sortWithinPartitions(
            "doc_id"
        )
        with_offsets = sorted_shards.mapInArrow(_add_shard_offsets, SHARD)
        written = write_table(with_offsets, f"{path}/shards", compression="zstd")

    tokens_by_shard = dict(written.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_sizes = np.array(
        [
            tokens_by_shard.get(shard, 0)
            for shard in range(max(tokens_by_shard, default=0) + 1)
        ]
    )
    manifest = {
        "vocabulary": vocabulary.tolist(),
        "shard_starts": lengths_to_offsets(shard_sizes).tolist(),
    }
    publish_json(spark, f"{path}/manifest.json", manifest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `(doc_id, start, n_tokens, ids)`, where `start` is the document's global token offset."""
    manifest = read_json(spark, f"{path}/manifest.json")
    vocabulary = np.array(manifest["vocabulary"], ID_TYPE)
    shard_starts = np.array(manifest["shard_starts"])

    def decode(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(
            batches, "data", BATCH_BYTES // ID_TYPE.itemsize
        ):
            lengths = batch["n_tokens"].to_numpy()
            control, data = (
                flatten_bytes(batch[stream])[0] for stream in ("control", "data")
            )
            ids = vocabulary.take(varbyte.decode(control, data, lengths))
            start = shard_starts[batch["shard"].to_numpy()] + batch["offset"].to_numpy()
            columns = {"doc_id": batch["doc_id"], "start": start, "n_tokens": lengths}
            yield pa.record_batch({**columns, "ids": binary_array(ids, lengths)})

    shards = spark.read.schema(SHARD).parquet(f"{path}/shards")
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _estimate_shard_count(tokens: DataFrame) -> int:
    """Estimate the shard count from the on-disk size of `tokens`, which avoids a scan."""
    spark = tokens.sparkSession
    directories = {unquote(file.rpartition("/")[0]) for file in tokens.inputFiles()}
    total_bytes = sum(get_size_bytes(spark, directory) for directory in directories)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / SHARD_BYTES),
    )


def _ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """Return the distinct ids, most frequent first. At most the tokenizer's vocabulary size plus one."""

    def count_ids(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, "ids", 16 * BATCH_BYTES):
            ids, counts = np.unique(
                flatten_token_ids(batch["ids"])[0], return_counts=True
            )
            yield pa.record_batch({"id": ids.astype(np.int64), "n": counts})

    totals = (
        tokens.mapInArrow(count_ids, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        totals.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
    )


def _compute_shard_boundaries(tokens: DataFrame, shards: int) -> np.ndarray:
    """Return the starting `doc_id` of each shard after shard 0.

    A global sort would also find range boundaries, but its sampling would re-encode every document.
    """
    stride = max(tokens.count() // (shards * IDS_PER_SHARD), 1)
    sampled = tokens.select("doc_id").where(pmod(xxhash64("doc_id"), lit(stride)) == 0)
    doc_ids = np.sort(sampled.toArrow()["doc_id"].to_numpy())
    return np.array(
        [chunk[0] for chunk in np.array_split(doc_ids, shards)[1:] if len(chunk)],
        np.int64,
    )


def _encode_tokens(
    tokens: DataFrame, vocabulary: np.ndarray, shard_boundaries: np.ndarray
) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        id_to_rank = np.zeros(vocabulary.max(initial=0) + 1, np.uint32)
        id_to_rank[vocabulary] = np.arange(len(vocabulary))
        for batch in limit_batch_bytes(batches, "ids", BATCH_BYTES):
            ids, lengths = flatten_token_ids(batch["ids"])
            encoded = varbyte.encode(id_to_rank.take(ids), lengths)
            shard = np.searchsorted(
                shard_boundaries, batch["doc_id"].to_numpy(), "right"
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "control": binary_array(encoded.control, encoded.control_lengths),
                    "data": binary_array(encoded.data, encoded.data_lengths),
                    "shard": shard.astype(np.int32),
                }
            )

    return tokens.mapInArrow(encode, CODED)


def _add_shard_offsets(batches: Batches) -> Batches:
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch["n_tokens"].to_numpy())
        running_total = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
