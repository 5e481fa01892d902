"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)` that processes the full output of the previous
stage. Every stage except the last filters `docs` and leaves its columns unchanged. `sf_dir`
contains the `documents` and `benchmark` tables.

All stages handle edge cases as defined in `starcast.llm.corpus`: rows without a `doc_id` are
skipped, duplicate ids count once, null text is treated as empty, text is never truncated, extra
columns are ignored regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.llm.decontamination import drop_contaminated
from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.language_id import LanguageIdentifier
from starcast.llm.near_dedup import drop_near_duplicates
from starcast.llm.packing import chunk_documents, pack
from starcast.llm.queries import SEQUENCE_END_ID, TOKENIZER, read
from starcast.llm.tokenizing import resolve_tokenizer_path
from starcast.sources.workspace import (
    Scratch,
    new_output_path,
    materialize,
    write_table,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on `lang` and drop documents mostly in unknown languages.

    Texts with no letters are also dropped. A null `lang` only excludes a document from training.
    """
    return LanguageIdentifier.fit(docs).keep(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (the first on a tie)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a whole benchmark item or any of its word 10-grams."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, start, length, doc_tokens, ids, sequence_id, offset)` for each chunk."""
    return pack(
        chunk_documents(docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_END_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Tables are written to the shared directory. Each intermediate table is deleted once the next
    one has been written; the final table is kept.
    """
    docs = read(spark, sf_dir)
    *filter_stages, (name, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in filter_stages:
            docs = scratch.result(materialize(stage(spark, docs, sf_dir)))
        return scratch.result(
            write_table(final_stage(spark, docs, sf_dir), new_output_path(spark, name))
        )
