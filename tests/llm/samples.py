"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import col, lit

from starcast.llm.tokenizing import ID_TYPE
from tests.support import create_df

SYLLABLES = {
    "north": ["sk", "orn", "vik", "hal", "fj", "und", "ek", "strø"],
    "south": ["la", "mi", "to", "ción", "pa", "que", "ra", "bo"],
    "east": ["zh", "wy", "cz", "sz", "dź", "ix", "yw", "gz"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row count label bucket start end length offset sequence_id ids term position kind score"
    " lang_pred content digest salt data fresh features n kept _route family language n_words runs"
    " _words _keys reason cluster distance code before"
).split()


def generate_text(seed, num_words, language="south"):
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 120_000)

# Null, empty, blank, tied, very long and other edge-case texts, with IDs across the int64 range.
EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\n\v\f\r",
    -5: "Tie A",
    -4: "TieA ",
    -3: "\0 \U0001f35c É é İ ΟΔΟΣ. <|endoftext|> don't a,b.., 12.5\x1c\x85x",
    -2: "ab" * 400,
    -1: None,
    2**40: LONG_TEXT,
    2**63 - 1: f"{LONG_TEXT} the very end",
}


def documents(spark, texts):
    return create_df(spark, list(texts.items()), "doc_id long, text string")


def with_dirty_rows(docs_df):
    """Add duplicate rows, rows with null IDs and conflicting column names to the documents."""
    null_text_df = docs_df.withColumn("text", lit(None).cast("string")).where(
        col("doc_id") == -5
    )
    null_id_df = docs_df.withColumn("doc_id", lit(None).cast("long"))
    dirty_df = docs_df.union(docs_df).union(null_text_df).union(null_id_df)
    return dirty_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other"))
    ).coalesce(4)


def index_by_id(df):
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def unpack_ids(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()
