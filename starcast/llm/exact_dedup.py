"""Deduplicate documents that are identical apart from whitespace, using only the DataFrame API.

Duplicates are aggregated in three stages, each comparing the full content, not just a digest:

1. map-side, so a task shuffles each text once however often it occurs in that task;
2. per digest and salt, with the number of salts proportional to the digest's row count;
3. across the best rows of the salted groups. Digests with a single salt skip this stage.

This handles skew: a text that makes up a third of the corpus is split into many normal-size groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    pmod,
    replace,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starcast.llm.corpus import (
    distinct_documents,
    anti_join,
    materialize_compact,
    select_texts,
)
from starcast.operators.joins import lookup
from starcast.sources.workspace import Scratch

WHITE_SPACE = " \t\n\v\f\r"

COPIES_PER_SALT = 256


def find_exact_duplicates(
    docs: DataFrame, copies_per_salt: int = COPIES_PER_SALT
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for every document.

    Texts are duplicates if they are identical after removing ASCII whitespace, and `text_sha256` is
    the hash of that normalized form. Each group keeps the text with the most code points, with ties
    going to the lowest `doc_id`. Null, empty and blank texts form one group. Rows with a null
    `doc_id` are skipped, duplicate ids count once, other columns are ignored, and empty input
    yields no rows.
    """
    content = _remove_whitespace(col("text"))
    rows = select_texts(docs).select(
        "doc_id", length("text").alias("chars"), content.alias("content")
    )
    rows = rows.withColumn("digest", digest_of(col("content")))

    with Scratch() as scratch:
        num_salts = ceil(count("*") / copies_per_salt).alias("salts")
        hot_keys = materialize_compact(
            rows.groupBy("digest").agg(num_salts).where(col("salts") > 1)
        )
        groups = materialize_compact(
            _aggregate_with_salt(lookup(rows, hot_keys, ["digest"], "left"))
        )

        unsalted_df = groups.where(~col("split")).withColumn(
            "group_size", size("members")
        )
        salted_df = groups.where("split")
        group_totals = salted_df.groupBy("text_sha256", "content").agg(
            F.min("best").alias("best"), F.sum(size("members")).alias("group_size")
        )
        merged_df = lookup(
            salted_df.drop("best"), group_totals, ["text_sha256", "content"]
        )
        members_df = merged_df.unionByName(unsalted_df).withColumn(
            "doc_id", explode("members")
        )
        keep_id = col("best.doc_id")
        is_kept = (col("doc_id") == keep_id).alias("kept")
        return scratch.result(
            members_df.select(
                "doc_id", keep_id.alias("keep_id"), "group_size", is_kept, "text_sha256"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all columns unchanged."""
    with Scratch() as scratch:
        duplicate_ids = materialize_compact(
            find_exact_duplicates(docs).where(~col("kept")).select("doc_id")
        )
        scratch.keep(duplicate_ids)
    return anti_join(distinct_documents(docs), duplicate_ids)


def digest_of(content: Column) -> Column:
    """Return the grouping hash of a text. Collisions are resolved by comparing the content."""
    return xxhash64(content)


def _remove_whitespace(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def _aggregate_with_salt(rows: DataFrame) -> DataFrame:
    """Run the first two stages, which are the partial and final phases of one aggregation.

    The salt is derived from the partition id so that duplicates within a task combine map-side. A
    group therefore collects the ids of `copies_per_salt` rows or of a few input partitions,
    whichever is larger.
    """
    salt = pmod(xxhash64(spark_partition_id()), col("salts"))
    is_salted = col("salt").isNotNull()
    best_doc = F.min(struct((-col("chars")).alias("shortness"), "doc_id"))
    groups = (
        rows.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(best_doc.alias("best"), collect_list("doc_id").alias("members"))
    )
    return groups.select(
        sha2("content", 256).alias("text_sha256"),
        is_salted.alias("split"),
        when(is_salted, col("content")).alias("content"),
        "best",
        "members",
    )
