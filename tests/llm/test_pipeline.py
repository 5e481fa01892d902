"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.samples import (
    LONG_TEXT,
    replace_random_words,
    unpack_ids,
    generate_text,
    with_dirty_rows,
)
from tests.support import create_df, list_working_tables

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

ITEM = generate_text("item", 30)
CLEAN_TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(2, 200, "north"),
    3: f"{generate_text(3, 50)}  \n",
    4: " ".join(ITEM.split()[:9]),
    5: LONG_TEXT,
}

# Documents that each filter stage should drop.
REJECTED_TEXTS_BY_STAGE = {
    "language_id": {10: None, 11: "", 12: "1 + 1 = 2", 13: "это совсем другой язык"},
    "exact_dedup": {0: generate_text(3, 50), 21: CLEAN_TEXTS[2]},
    "near_dedup": {30: replace_random_words(CLEAN_TEXTS[1], 0, 2)},
    "decontamination": {
        40: f"{generate_text(40, 99)} {ITEM[:150]} {generate_text(41, 99)}"
    },
}


def table(spark, texts):
    languages = {2: "north", 21: "north", 4: None, 13: None}
    rows = [
        (doc_id, text, languages.get(doc_id, "south"), None)
        for doc_id, text in texts.items()
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    all_texts = CLEAN_TEXTS | {
        doc_id: text
        for texts in REJECTED_TEXTS_BY_STAGE.values()
        for doc_id, text in texts.items()
    }
    with_dirty_rows(table(spark, all_texts)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = create_df(spark, [(1, ITEM), (2, None)], "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_drops_expected_rows_and_preserves_columns(
    spark, tables_dir, name, stage
):
    docs_df = with_dirty_rows(table(spark, CLEAN_TEXTS | REJECTED_TEXTS_BY_STAGE[name]))
    filtered_df = stage(spark, docs_df, tables_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    expected_df = docs_df.where(col("doc_id").isin(list(CLEAN_TEXTS))).distinct()
    assert sorted(filtered_df.collect()) == sorted(expected_df.collect())


def test_pipeline_packs_clean_documents_and_removes_working_tables(
    spark, tables_dir, encode
):
    tables_before = list_working_tables(spark)
    tokens_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, tables_dir).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(unpack_ids(row.ids))
    assert tokens_by_doc == {
        doc_id: [*encode(text), 2] for doc_id, text in CLEAN_TEXTS.items()
    }
    assert list_working_tables(spark) == tables_before


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, tables_dir, stage):
    assert stage(spark, table(spark, {}), tables_dir).collect() == []
