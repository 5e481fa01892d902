from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, when

from starcast.llm import exact_dedup
from starcast.llm.exact_dedup import find_exact_duplicates
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_dirty_rows
from tests.support import assert_same_rows


def expected(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(brute_force.words(text))].append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for keep_id in [min(group)[1]]
        for _, doc_id in group
    ]


def test_handles_edge_case_rows(spark):
    rows = find_exact_duplicates(
        with_dirty_rows(documents(spark, EDGE_CASE_TEXTS))
    ).collect()
    assert_same_rows(rows, expected(EDGE_CASE_TEXTS))
    assert (-4, -5, 2, False) in [row[:4] for row in rows]


def test_resolves_hash_collisions_in_every_stage(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest_of", length)
    texts = {doc_id: f"copy{' ' * (doc_id % 7)}{doc_id % 3}" for doc_id in range(200)}
    texts |= {200: "ab", 201: "a b", 202: "cd"}
    result_df = find_exact_duplicates(documents(spark, texts), copies_per_salt=4)
    assert_same_rows(result_df.collect(), expected(texts))


def test_hot_key_is_salted_across_groups(spark):
    text_col = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs_df = (
        spark.range(30_000, numPartitions=20)
        .select("id", text_col)
        .toDF("doc_id", "text")
    )
    result_df = find_exact_duplicates(docs_df)
    assert result_df.where("keep_id = 0 AND group_size = 10000").count() == 10_000
    groups_df = spark.read.parquet(*result_df.inputFiles())
    assert groups_df.agg(F.max(size("members"))).first()[0] <= 2000


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []
