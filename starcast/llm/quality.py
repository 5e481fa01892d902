"""Judge texts by how far they diverge from their language, in DataFrame operations alone.

A text has two histograms: one over classes of characters, and one over a language's commonest
words, with a last bin for all others. Shouting, markup and tables of figures distort the first;
keyword lists and menus distort the second. Each is compared with the language's reference by the
Jensen-Shannon distance (Endres and Schindelin, 2003), which runs from 0 to 1.

A reference is the mean histogram of a language's documents. A family of copies counts as one
document, and the mean is taken a second time without the documents that the first one rejects.

Three guards keep small samples from deciding: texts under a minimum length are not compared, the
limit on a distance widens by the noise that a text's length leaves, and a language needs a minimum
of documents to have a reference.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starcast.llm.corpus import materialize_compact, select_texts
from starcast.llm.text_statistics import STATISTICS, with_statistics
from starcast.operators.joins import lookup
from starcast.operators.ordering import top_k
from starcast.sources.workspace import Scratch

# The commonest class comes first, as each is looked for in what the earlier ones leave. What all
# of them leave, such as symbols and control characters, is one more class.
CHARACTER_CLASSES = {
    "small_letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "spaces": r"\p{Zs}\t",
    "capitals": r"\p{Lu}\p{Lt}",
    "punctuation": r""".,;:!?'"()¡¿。、，\p{Pd}\p{Pi}\p{Pf}""",
    "line_breaks": r"\r\n",
    "digits": r"\p{N}",
}

# Small letters and spaces that make up most of many texts. Listed one by one, they take Java one
# look into a table, where the classes above take it several tests for each character.
PLAIN_TEXT_PATTERN = f"[{string.ascii_lowercase} ]+"

# A word is known by its first stretch of letters.
TERM_PATTERN = r"([\p{L}\p{M}]+)\S*"

# The language of documents that name none.
UNDETERMINED_LANGUAGE = "und"

# A divergence may exceed its limit by this many times what chance alone gives on average.
NOISE_ALLOWANCE = 1.5


@dataclass(frozen=True)
class QualityRules:
    """What a text must meet to be kept.

    Attributes:
        min_words: Shorter texts fail without being compared.
        max_repeat_percent: So do texts with more of their words in repeated windows.
        character_distance: The limit on the distance of a long text's character classes.
        word_distance: The same for its common words.
        common_words: How many words of each language have a bin of their own.
        min_reference_documents: A language with fewer usable documents has no reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.3
    word_distance: float = 0.25
    common_words: int = 32
    min_reference_documents: int = 10

    def bins(self) -> dict[str, int]:
        """The size of each histogram."""
        return {"character": len(CHARACTER_CLASSES) + 1, "word": self.common_words + 1}


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """A verdict on every document, against references that are learned from all of them.

    Returns `doc_id`, the `STATISTICS`, `base_failed` (too short or too repetitive), `kept`, the
    `reason` for a rejection, and the nearest `language` with the `character_distance` and
    `word_distance` from it. A text is compared with its own `lang` and with every language whose
    common words it uses, so a wrong label does no harm. Of equally near languages the first by
    name is taken, and a distance right at its limit passes.

    Documents with a null `lang` form the language `und`. If a document's own language has no
    reference, foreign cannot be told from poor, and only the base rules can reject it. A null text
    has no words, and texts are read whole. Rows without a `doc_id` are skipped, a repeated one
    counts once, other columns are ignored, and no documents give no rows.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE))
    corpus = select_texts(docs, "lang").withColumn("lang", lang)
    with Scratch() as scratch:
        profiles = materialize_compact(_profile_documents(corpus, rules))
        samples = materialize_compact(_build_histograms(corpus, profiles, rules))
        references = _build_references(samples, rules)
        fit = struct(
            "excess", "language", "character_distance", "word_distance", "worst"
        )
        nearest = (
            _compare_to_references(samples, references, rules)
            .groupBy("doc_id")
            .agg(
                F.min(fit).alias("fit"),
                bool_or(col("language") == col("lang")).alias("is_known"),
            )
        )
        reason = (
            when(col("n_words") < rules.min_words, "too_short")
            .when(col("base_failed"), "repetitive")
            .when(col("is_known") & (col("fit.excess") > 1), col("fit.worst"))
        )
        verdicts = profiles.join(nearest, "doc_id", "left").select(
            "doc_id",
            *STATISTICS,
            "base_failed",
            reason.isNull().alias("kept"),
            reason.alias("reason"),
            *[
                f"fit.{name}"
                for name in ("language", "character_distance", "word_distance")
            ],
        )
        return scratch.result(verdicts)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """The root of the Jensen-Shannon divergence in bits, for two arrays that each sum to 1."""

    def term(p: Column, q: Column) -> Column:
        return sum(
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )

    both_ways = aggregate(zip_with(left, right, term), lit(0.0), lambda a, b: a + b)
    return sqrt(greatest(both_ways / 2, lit(0.0)))


def _profile_documents(corpus: DataFrame, rules: QualityRules) -> DataFrame:
    """What can be said of each text alone, with its number of `characters` in each class."""
    blanks = octet_length("text") - octet_length(replace("text", lit(" ")))
    rows = with_statistics(corpus).withColumns(
        {"left_0": length("text"), "blanks": blanks}
    )
    patterns = [
        PLAIN_TEXT_PATTERN,
        *[f"[{members}]+" for members in CHARACTER_CLASSES.values()],
    ]
    for done, pattern in enumerate(patterns, 1):
        rows = rows.withColumn("text", regexp_replace("text", pattern, ""))
        rows = rows.withColumn(f"left_{done}", length("text"))
    left = [col(f"left_{done}") for done in range(len(patterns) + 1)]
    plain, small, spaces, *others = (
        before - after for before, after in zip(left, [*left[1:], 0])
    )
    per_class = [small + plain - col("blanks"), spaces + col("blanks"), *others]

    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return rows.select(
        "doc_id",
        "lang",
        "family",
        *STATISTICS,
        ((n_words < rules.min_words) | repetitive).alias("base_failed"),
        left[0].alias("n_characters"),
        array(*per_class).alias("characters"),
    )


def _explode_terms(corpus: DataFrame) -> DataFrame:
    """`(doc_id, language, term)` for each use of a term, from a table that is quick to read again.

    Finding the terms costs far more than storing those of each text as one string.
    """
    found = array_join(regexp_extract_all(lower("text"), lit(TERM_PATTERN), 1), " ")
    listed = materialize_compact(
        corpus.select("doc_id", col("lang").alias("language"), found.alias("terms"))
    )
    terms = split(nullif("terms", lit("")), " ")
    return listed.select("doc_id", "language", explode(terms).alias("term"))


def _build_histograms(
    corpus: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Both histograms as shares, for each text to be compared and each `language` it may be in."""
    terms = _explode_terms(corpus)
    counted = terms.groupBy("language", xxhash64("term").alias("term")).count()
    common = top_k(
        counted, ["language"], [desc("count"), asc("term")], rules.common_words
    )

    used = terms.select("doc_id", xxhash64("term").alias("term"))
    uses = lookup(used, materialize_compact(common.drop("count")), ["term"]).select(
        "doc_id", "language", "rank"
    )
    per_rank = [count_if(col("rank") == rank + 1) for rank in range(rules.common_words)]
    usage = (
        uses.union(profiles.select("doc_id", "lang", lit(None)))
        .groupBy("doc_id", "language")
        .agg(array(*per_rank).alias("common"), count("rank").alias("n_common"))
    )

    words = array_append("common", col("n_words") - col("n_common"))
    compared = profiles.where(~col("base_failed") & (col("n_words") > 0))
    return compared.join(usage, "doc_id").select(
        *["doc_id", "lang", "family", "language", "n_characters", "n_words"],
        transform("characters", lambda n: n / col("n_characters")).alias(
            "character_shares"
        ),
        transform(words, lambda n: n / col("n_words")).alias("word_shares"),
    )


def _build_references(samples: DataFrame, rules: QualityRules) -> DataFrame:
    """`(language, character_reference, word_reference)` for the languages with enough documents."""
    own = samples.where(col("language") == col("lang"))
    family = ["language", "family"]
    large = own.groupBy(*family).count().where(col("count") > 1)
    own = lookup(own, materialize_compact(large), family, "left")
    weight = 1 / coalesce("count", lit(1))

    def mean(name: str, bins: int) -> Column:
        totals = [F.sum(col(f"{name}_shares")[place] * weight) for place in range(bins)]
        return array(*[total / F.sum(weight) for total in totals]).alias(
            f"{name}_reference"
        )

    def averaged(rows: DataFrame) -> DataFrame:
        means = [mean(name, bins) for name, bins in rules.bins().items()]
        found = rows.groupBy("language").agg(
            *means, F.round(F.sum(weight)).alias("support")
        )
        supported = found.where(col("support") >= rules.min_reference_documents)
        return materialize_compact(supported.drop("support"))

    return averaged(
        _compare_to_references(own, averaged(own), rules).where(col("excess") <= 1)
    )


def _compare_to_references(
    samples: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add both distances, the `worst` of them against its limit, and that ratio as `excess`."""
    rows = lookup(samples, references, ["language"])
    ratios = []
    for name, bins in rules.bins().items():
        column = f"{name}_distance"
        distance = jensen_shannon_distance(
            col(f"{name}_shares"), col(f"{name}_reference")
        )
        # For n draws from the reference itself, 8 n times the divergence in nats is chi-squared.
        noise = (bins - 1) / (8 * math.log(2) * col(f"n_{name}s"))
        limit = sqrt(getattr(rules, column) ** 2 + NOISE_ALLOWANCE * noise)
        rows = rows.withColumn(column, distance)
        excess = (col(column) / limit).alias("excess")
        ratios.append(struct(excess, lit(column).alias("worst")))
    # As a generator's output, the ratio is computed once however often it is tested.
    return rows.select("*", inline(array(greatest(*ratios))))
