"""Word, symbol and repetition counts for a text, implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BREAK_PATTERN = r"[\t\n\x0B\f\r]"
SYMBOL_PATTERN = r"[#*$%&|<>]"

WINDOW_WORDS = 3

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# An n-gram's key packs its hash above its position bits, so sorting makes equal n-grams adjacent.
_POSITION_BITS = 32


def with_statistics(df: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns and `family`, computed from the non-null `text` column.

    - `n_words` and `word_chars`: words delimited by ASCII whitespace, and their total code points.
    - `n_symbols`: characters that match `SYMBOL_PATTERN`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.

    `family` is a MinHash of the trigrams, shared by exact duplicates and by most near duplicates.
    """
    words = col("_words")
    # Splitting on a literal space needs no regex, which avoids a regex match for every word.
    split_words = array_remove(
        split(regexp_replace("text", BREAK_PATTERN, " "), " "), ""
    )
    lines = F.filter(split("text", r"\n"), lambda line: line.rlike(WORD_PATTERN))

    def encode_ngram(_: Column, position: Column) -> Column:
        ngram_hash = F.hash(
            *[words[position + offset] for offset in range(WINDOW_WORDS)]
        )
        return shiftleft(ngram_hash.cast("long"), _POSITION_BITS) + position

    def decode_ngram(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram_text = array_join(F.slice(words, position + 1, WINDOW_WORDS), " ")
        return struct(ngram_text.alias("words"), position.alias("place"))

    # Hashes only select candidates. N-grams are then compared by their words.
    first_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    candidates = _adjacent_matches("_keys", lambda key: shiftright(key, _POSITION_BITS))
    candidates = array_distinct(candidates)
    repeat_starts = _adjacent_matches(
        "_suspects", lambda candidate: candidate["words"]
    )["place"]
    covered_positions = transform(
        repeat_starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
    )
    counts = [
        size(words),
        length(concat_ws("", words)),
        regexp_count("text", lit(SYMBOL_PATTERN)),
        size("_lines") - size(array_distinct("_lines")),
        size(array_distinct(flatten(covered_positions))),
    ]
    return (
        df.withColumns({"_words": split_words, "_lines": lines})
        .withColumn("_keys", sort_array(transform(first_words, encode_ngram)))
        .withColumn("_suspects", sort_array(transform(candidates, decode_ngram)))
        .withColumns(
            {name: count.cast("long") for name, count in zip(STATISTICS, counts)}
        )
        .withColumn("family", xxhash64(decode_ngram(get("_keys", 0))["words"]))
        .drop("_words", "_lines", "_keys", "_suspects")
    )


def _adjacent_matches(sorted_col: str, key_fn: Callable[[Column], Column]) -> Column:
    """Return the elements of an array column, once per adjacent element that has the same key."""

    def matches_next(position: Column) -> Column:
        return key_fn(get(sorted_col, position - 1)) == key_fn(
            get(sorted_col, position)
        )

    pair_starts = F.filter(sequence(lit(1), size(sorted_col)), matches_next)
    return flatten(transform(pair_starts, lambda start: F.slice(sorted_col, start, 2)))
