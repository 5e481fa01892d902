"""Find benchmark passages in a corpus with a positional inverted index, without Python UDFs.

The index stores a posting `(term, doc_id, position)` for every word. A phrase matches where the
posting lists of its terms intersect, after subtracting each term's offset in the phrase. The lists
are intersected starting with the rarest term, so postings of common words are needed only for the
few remaining candidate documents.
"""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from starcast.llm.corpus import (
    distinct_documents,
    semi_join,
    anti_join,
    materialize_compact,
    select_texts,
)
from starcast.operators.joins import lookup
from starcast.sources.workspace import Scratch, write_table

PASSAGE_WORDS = 10

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Separators are listed
# individually because Java regexes check single characters in one table but test ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Sentinel term appended to each text. Words are never empty, so it cannot occur in a phrase.
END_TOKEN = ""

POSTINGS_SCHEMA = "term string, doc_id long, position int"


@dataclass(frozen=True)
class PositionalIndex:
    """The postings of a corpus, partitioned by document and clustered by term within each file.

    Building it requires no shuffle, and the postings of very common words span all files.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, only_for: DataFrame | None = None
    ) -> Self:
        """Index every text, writing to the new directory `path` or else to a working table.

        If `only_for` is given, only the terms that occur in its phrases are indexed.
        """
        tokens = array_append(_words("text"), END_TOKEN)
        words_df = select_texts(docs).select(
            "doc_id", posexplode(tokens).alias("position", "word")
        )
        postings = words_df.select(
            _normalize_term(col("word")).alias("term"), "doc_id", "position"
        )
        if only_for is not None:
            query_terms = only_for.select(explode(_tokenize("phrase")).alias("term"))
            end_token_df = docs.sparkSession.range(1).select(lit(END_TOKEN))
            postings = semi_join(postings, query_terms.union(end_token_df).distinct())
        # Term order is irrelevant, and Spark sorts on one numeric key without comparing rows.
        postings = postings.sortWithinPartitions(F.hash("term"))
        return cls(
            write_table(postings, path, compression="zstd")
            if path
            else materialize_compact(postings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `build`, to reuse it for other benchmarks."""
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return `(doc_id, n_words)` for every document, including unindexed words in the count."""
        end_postings = self.postings.where(col("term") == END_TOKEN)
        return end_postings.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return `(phrase, doc_id, start, end)` for every occurrence of each distinct `phrase`.

        `start` and `end` are word offsets, and `end` is exclusive. With no `slack` the words must
        be consecutive. Otherwise each may be up to `slack` positions from its expected position
        relative to the phrase's rarest term, which also matches passages with inserted or swapped
        words. A phrase without words never matches.
        """
        with Scratch() as scratch:
            phrase_no = monotonically_increasing_id().alias("phrase_no")
            phrases = materialize_compact(
                phrases.select("phrase").distinct().select("phrase", phrase_no)
            )
            phrase_terms = materialize_compact(self._slots(phrases))

            rarest = phrase_terms.where(col("rarity") == 1)
            origin = (col("position") - col("offset")).alias("origin")
            anchors = lookup(self._lists(rarest), rarest, ["term"]).select("*", origin)

            second_rarest = phrase_terms.where(
                col("rarity") == least(lit(2), "n_slots")
            )
            candidates = materialize_compact(
                _intersect_postings(
                    anchors, second_rarest, self._lists(second_rarest), slack
                )
            )

            candidate_postings = semi_join(
                self._lists(phrase_terms), candidates.select("doc_id").distinct()
            )
            partial_matches = _intersect_postings(
                candidates, phrase_terms, candidate_postings, slack
            )
            full_matches = partial_matches.where(col("n_found") == col("n_slots"))
            matches = lookup(full_matches, phrases, ["phrase_no"])
            return scratch.result(
                materialize_compact(matches.select("phrase", "doc_id", "start", "end"))
            )

    def _slots(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into `(phrase_no, n_slots, offset, term, rarity)`, one row per word.

        `rarity` ranks the terms of a phrase by corpus frequency, with 1 for the rarest.
        """
        phrase_terms = phrases.select(
            "phrase_no", posexplode(_tokenize("phrase")).alias("offset", "term")
        )
        term_counts = self._lists(phrase_terms).groupBy("term").count()
        phrase_window = Window.partitionBy("phrase_no")
        rarity = row_number().over(
            phrase_window.orderBy(asc_nulls_first("count"), "offset")
        )
        window_cols = {"rarity": rarity, "n_slots": count("*").over(phrase_window)}
        return (
            lookup(phrase_terms, term_counts, ["term"], "left")
            .withColumns(window_cols)
            .drop("count")
        )

    def _lists(self, phrase_terms: DataFrame) -> DataFrame:
        """Return the postings of the terms in `phrase_terms`."""
        return semi_join(self.postings, phrase_terms.select("term").distinct())


def extract_passages(
    benchmark: DataFrame, ngram_size: int = PASSAGE_WORDS
) -> DataFrame:
    """Return `(item_id, phrase)` for each word n-gram of an item, or the whole item if shorter."""
    items = benchmark.select("item_id", _tokenize("text").alias("terms"))
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("terms", start, ngram_size), " ")
    )
    return items.where(size("terms") > 0).select(
        "item_id", explode(ngrams).alias("phrase")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = PASSAGE_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return `(doc_id, n_words, spans, items)` for every document.

    `benchmark` has the columns `item_id` and `text`. `spans` are the maximal word ranges
    `(start, end)` covered by matches of its passages (see `extract_passages`), and `items` are the
    sorted ids of the matched items. Both arrays are empty for a clean document.

    Null or empty text has no words, in either input. An item with a null id contributes to `spans`
    but not to `items`, and a duplicate item is listed once. Documents with a null `doc_id` are
    skipped, duplicate ids count once, other columns are ignored, and empty input yields no rows.
    """
    with Scratch() as scratch:
        passages = extract_passages(benchmark, ngram_size)
        index = PositionalIndex.build(docs, only_for=passages)
        matches = index.search(passages, slack)

        matched_items = lookup(
            matches.select("doc_id", "phrase").distinct(), passages, ["phrase"]
        )
        items_by_doc = matched_items.groupBy("doc_id").agg(
            array_sort(collect_set("item_id")).alias("items")
        )
        report = index.lengths()
        for agg_df in (_merge_spans(matches), items_by_doc):
            report = report.join(agg_df, "doc_id", "left")
        array_cols = {name: coalesce(name, array()) for name in ("spans", "items")}
        return scratch.result(materialize_compact(report.withColumns(array_cols)))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = PASSAGE_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, leaving all columns unchanged."""
    with Scratch() as scratch:
        passages = extract_passages(benchmark, ngram_size)
        matches = PositionalIndex.build(docs, only_for=passages).search(passages, slack)
        contaminated_ids = materialize_compact(matches.select("doc_id").distinct())
        scratch.keep(contaminated_ids)
    return anti_join(distinct_documents(docs), contaminated_ids)


def _words(col_name: str) -> Column:
    return regexp_extract_all(col_name, lit(WORD_PATTERN), 0)


def _tokenize(col_name: str) -> Column:
    return transform(_words(col_name), _normalize_term)


def _normalize_term(word: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster, but safe only for pure ASCII words."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def _intersect_postings(
    candidates: DataFrame, phrase_terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Return the candidates `(phrase_no, doc_id, origin)` that match any of `phrase_terms`.

    A term matches within `slack` of its expected position. The result includes `n_found`, the
    number of matched terms, and the `start` and `end` of the span they cover.
    """
    expected_pos = col("origin") + col("offset")
    expected = lookup(
        candidates.select("phrase_no", "doc_id", "origin"), phrase_terms, ["phrase_no"]
    )
    expected = expected.withColumn(
        "position", explode(sequence(expected_pos - slack, expected_pos + slack))
    )
    matched = expected.join(postings, ["doc_id", "position", "term"])
    return matched.groupBy("phrase_no", "doc_id", "origin", "n_slots").agg(
        size(collect_set("offset")).alias("n_found"),
        F.min("position").alias("start"),
        (F.max("position") + 1).alias("end"),
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches and return `(doc_id, spans)`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = when(col("start") <= prev_max_end, 0).otherwise(1)
    with_span_ids = matches.withColumn("opens", is_new_span).withColumn(
        "span", F.sum("opens").over(doc_window)
    )
    bounds = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = with_span_ids.groupBy("doc_id", "span").agg(bounds.alias("bounds"))
    return spans.groupBy("doc_id").agg(
        array_sort(collect_list("bounds")).alias("spans")
    )
