import random

from pyspark.sql.functions import udf

from starcast.llm.decontamination import PositionalIndex, find_contamination
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_dirty_rows,
)
from tests.support import create_df

ITEMS_SCHEMA = "item_id long, text string"


def assert_equals_brute_force(spark, docs_df, texts, items):
    actual = {}
    for doc_id, row in index_by_id(
        find_contamination(docs_df, create_df(spark, items, ITEMS_SCHEMA))
    ).items():
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        actual[doc_id] = row.n_words, matched_positions, row.items
    assert actual == brute_force.contamination(texts, items)
    return actual


def test_finds_overlapping_matches_with_small_vocabulary(spark):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choices(["a ", "A_", "b, ", "É-", "é\n"], [8, 8, 8, 1, 1], k=num_words)
        )

    texts = {doc_id: make_text(doc_id) for doc_id in range(100)}
    items = [
        (item_id, make_text(num_words))
        for item_id, num_words in enumerate([7, 9, 10, 11, 30, 30])
    ]
    actual = assert_equals_brute_force(spark, documents(spark, texts), texts, items)
    assert (
        10
        < sum(bool(matched_positions) for _, matched_positions, _ in actual.values())
        < 95
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-9:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "TIE"),
        (3, "TIE"),
        (10, "tie a"),
        (None, "tiea"),
    ]
    items += [(4, f"{suffix} the very end"), (5, "words that occur nowhere")]
    actual = assert_equals_brute_force(
        spark,
        with_dirty_rows(documents(spark, EDGE_CASE_TEXTS)),
        EDGE_CASE_TEXTS,
        items,
    )
    assert actual[2**63 - 1][2] == [4]


def test_saved_index_supports_exact_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "so the rare old bird",
        "the rare and old bird",
        "the rare one is no old bird",
    ]
    texts += ["old bird the"]
    PositionalIndex.build(documents(spark, dict(enumerate(texts))), f"{tmp_path}/index")
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    phrases_df = create_df(
        spark, [("The rare old bird",), ("",), (None,)], "phrase string"
    )
    assert [row[1:] for row in index.search(phrases_df).collect()] == [(0, 1, 5)]
    proximity_matches = index.search(phrases_df, slack=1).collect()
    assert sorted(row[1:] for row in proximity_matches) == [(0, 1, 5), (1, 0, 5)]


def test_each_text_is_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    texts = {1: "a rare old bird", 2: "?!", 3: "x".join(map(chr, range(300)))}
    docs_df = documents(spark, texts).withColumn("text", count_reads("text"))
    assert_equals_brute_force(spark, docs_df, texts, [(1, "Rare old")])
    assert read_count.value == len(texts)


def test_handles_empty_input(spark):
    assert_equals_brute_force(spark, documents(spark, {}), {}, [(1, "word")])
    assert_equals_brute_force(spark, documents(spark, {1: "word"}), {1: "word"}, [])
