"""Predefined corpus queries over a directory of tables, each a function of `(spark, data_dir)`.

The directory contains `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `quality`,
`toxic`), `benchmark` (`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`). Each query runs
one operator over a full table and summarizes large outputs, such as texts and token ids, by their
size and checksum.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    map_keys,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from starcast.llm.clustering import k_means, quantize
from starcast.llm.corpus import assign_fold, materialize_compact
from starcast.llm.decontamination import find_contamination
from starcast.llm.exact_dedup import find_exact_duplicates
from starcast.llm.language_id import LanguageIdentifier
from starcast.llm.language_model import LanguageModel
from starcast.llm.near_dedup import find_near_duplicates
from starcast.llm.packing import chunk_documents, pack
from starcast.llm.quality import evaluate_quality
from starcast.llm.substring_dedup import remove_repeats
from starcast.llm.token_files import read_token_files, write_token_files
from starcast.llm.tokenizing import resolve_tokenizer_path
from starcast.llm.toxicity import ToxicityModel
from starcast.sources.workspace import new_output_path

TOKENIZER = "word_bpe_49k.json"

# End-of-document token ids for token files and for packed sequences.
FILE_END_ID = 1
SEQUENCE_END_ID = 2


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted similarity of 0.8 over five-word shingles."""
    return find_near_duplicates(read(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and summarize each document."""
    path = new_output_path(spark, "tokens")
    write_token_files(
        read(spark, data_dir), path, resolve_tokenizer_path(TOKENIZER), FILE_END_ID
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and summarize the removals per document."""
    return remove_repeats(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read(spark, data_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM plain
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 4,096 tokens and return each chunk's position."""
    chunks = chunk_documents(
        read(spark, data_dir), resolve_tokenizer_path(TOKENIZER), SEQUENCE_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack(chunks).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a classifier chain that predicts `junk` first.

    A document is `toxic` if its `score` exceeds 0.5, so a tie counts as non-toxic.
    """
    docs = read(spark, data_dir)
    labels = read(spark, data_dir, "labels").withColumn("junk", 1 - col("quality"))
    predictions = ToxicityModel.fit(docs, labels, ["junk", "toxic"]).predict(docs)
    junk_prob, toxic_prob = (
        col("probabilities")[category] for category in ("junk", "toxic")
    )
    return predictions.select(
        "doc_id",
        (toxic_prob > 0.5).alias("toxic"),
        toxic_prob.alias("score"),
        junk_prob.alias("junk_chance"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read(spark, data_dir)
    held_out = assign_fold(7) == 2
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained on four of five folds."""
    docs = read(spark, data_dir)
    held_out = assign_fold(5) == 0
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    languages = array_join(map_keys("shares"), ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the words covered by benchmark 10-grams and the items they match."""
    matches = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), sought AS (
    SELECT id AS item_id, least(len(w), 10) AS size,
        unnest([array_to_string(w[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
    FROM words WHERE is_item AND len(w) > 0
), offered AS (
    SELECT id AS doc_id, unnest(range(1, len(w) - size + 2)) AS start,
        unnest([array_to_string(w[i:i + size - 1], ' ')
            FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM words, (SELECT DISTINCT size FROM sought) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM offered JOIN sought USING (phrase)
)
SELECT id AS doc_id, any_value(len(w)) AS n_words,
    count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM words LEFT JOIN hits ON doc_id = id WHERE NOT is_item GROUP BY id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it is typical of its language."""
    return evaluate_quality(read(spark, data_dir))


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each row of `collapse_runs` by its run count, longest run and two checksums.

    Ties for the longest run go to the first. `exponent_milli` is that run's length divided by its
    period, in thousandths. The longest-run columns are null for a document with no runs.
    """
    ranked = transform("runs", lambda run: struct(-run["length"], run.alias("run")))
    longest = array_min(ranked)["run"]
    line_format = "%s,%s,%s\n"
    fields = ("start", "length", "period")
    lines = transform(
        "runs", lambda run: format_string(line_format, *map(run.getField, fields))
    )
    summary = collapsed.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_dropped",
    )
    return materialize_compact(summary)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8) and return each embedding's cluster and squared distance, with inertias."""
    result = k_means(
        quantize(read(spark, data_dir, "embeddings"), dimensions=64), k=8, seed=3
    )
    distance_sums = dict(
        result.assignments.groupBy("cluster").sum("distance").collect()
    )
    inertias = [
        distance_sums.get(cluster, 0) for cluster in range(len(result.centroids))
    ]
    digests = [
        sha256(",".join(map(str, row)).encode()).hexdigest() for row in result.centroids
    ]
    cluster = col("cluster")
    return result.assignments.withColumns(
        {
            "cluster_inertia": lit(inertias).cast("array<long>")[cluster],
            "inertia": lit(sum(inertias)).cast("long"),
            "centroid_sha256": lit(digests).cast("array<string>")[cluster],
        }
    )
