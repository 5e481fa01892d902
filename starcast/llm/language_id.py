"""Identify languages by modelling each document as a mixture of languages (Lui et al., 2014).

Each language is a distribution over hashed byte n-grams of words, estimated from all labelled
texts. An additional uniform component covers unknown languages. Expectation-maximisation estimates
the share of a document's words explained by each component. Languages are then added in order of
their shares, and the set with the best penalised likelihood is selected.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, map_filter, map_values

from starcast.llm import mixtures
from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    limit_batch_bytes,
    flatten_bytes,
    chunk_slices,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sums,
)
from starcast.llm.corpus import (
    distinct_documents,
    anti_join,
    lean_settings,
    materialize_compact,
    select_texts,
)
from starcast.llm.words import Lexicon, normalize_to_letters, build_lexicon

UNDETERMINED = "und"

ORDERS = (2, 3, 4)
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS

# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
SMOOTHING = 0.01

# Floor on word likelihoods, so that a single outlier word cannot determine the prediction.
LEAST_LIKELIHOOD = 1e-6

# The model has `BUCKETS` floats per language, so this caps the broadcast at 128 MB.
MAX_LANGUAGES = 512

# Limit on the bytes of text per batch multiplied by the number of languages.
BATCH_VOLUME = 2**24

PREDICTIONS = "doc_id long, n_words long, lang_pred string, score double, shares map<string,double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """The learned `languages`, each with the log ratios of its n-gram probabilities to uniform."""

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Train on the full `text` of every document whose `lang` is neither null nor `und`.

        Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct languages.
        """
        labelled_df = select_texts(docs, "lang").where(col("lang") != UNDETERMINED)
        lang_rows = (
            labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
        languages = sorted(row.lang for row in lang_rows)

        partial_counts = labelled_df.mapInArrow(
            _count_ngrams, "lang string, bucket long, n double"
        )
        with lean_settings(docs.sparkSession):
            totals = (
                partial_counts.groupBy("lang", "bucket")
                .agg(F.sum("n").alias("n"))
                .toArrow()
            )
        counts = np.zeros((len(languages), BUCKETS))
        lang_idx = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_idx, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        ratios = counts * BUCKETS / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages, np.log((1 - SMOOTHING) * ratios + SMOOTHING).astype(np.float32)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_words, lang_pred, score, shares)` from each document's full text.

        `shares` are the proportions of the selected languages, with `und` for words that fit none.
        `lang_pred` is the selected language with the largest share, with ties broken by name, and
        `score` is that share. If only `und` is selected, `lang_pred` is the closest learned
        language and `score` is 0.

        Text that is null or has no letters yields `und` with score 0 and no shares, as does every
        text if no language was learned. Rows with a null `doc_id` are skipped, duplicate ids count
        once, other columns are ignored, and empty input yields no rows.
        """
        log_ratios_bc = docs.sparkSession.sparkContext.broadcast(self.log_ratios)
        labels = [*self.languages, UNDETERMINED]

        def predict_partition(batches: Batches) -> Batches:
            for batch in limit_batch_bytes(
                batches, "text", BATCH_VOLUME // max(len(labels), 4)
            ):
                yield _predict_batch(batch, pa.array(labels), log_ratios_bc.value)

        return select_texts(docs).mapInArrow(predict_partition, PREDICTIONS)

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_share: float = 0.5,
    ) -> DataFrame:
        """Keep the documents whose combined share of `languages` is at least `min_share`.

        `languages` defaults to all learned languages. Texts without letters are always dropped,
        and are the only ones dropped if no language was learned. All columns are left unchanged.
        """
        target_langs = self.languages if languages is None else languages
        shares = map_values(
            map_filter("shares", lambda lang, _: lang.isin(list(target_langs)))
        )
        total_share = aggregate(shares, lit(0.0), lambda acc, x: acc + x)
        is_rejected = (col("n_words") == 0) | (
            lit(bool(self.languages)) & (total_share < min_share)
        )
        rejected_ids = materialize_compact(
            self.predict(docs).where(is_rejected).select("doc_id")
        )
        return anti_join(distinct_documents(docs), rejected_ids)


def _hash_ngrams(vocab: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the n-grams of space-padded words, returning `(buckets, counts per word)` per order."""
    data, lengths = flatten_bytes(pc.binary_join_element_wise(" ", vocab, " ", ""))
    byte_windows = sliding_uint64(data)
    starts = lengths_to_offsets(lengths)[:-1]
    by_order = []
    for order in ORDERS:
        counts = np.maximum(lengths - order + 1, 0)
        ngrams = byte_windows[concat_ranges(starts, counts)] & 2 ** (8 * order) - 1
        by_order.append(
            ((ngrams * GOLDEN_GAMMA >> 64 - BUCKET_BITS).view(np.int64), counts)
        )
    return by_order


def _build_letter_lexicon(texts: pa.Array) -> Lexicon:
    """Build a lexicon of the words that contain a letter, normalized to letters only."""
    vocab, word_ids, lengths = build_lexicon(texts)
    has_letter = pc.match_substring_regex(vocab, r"\pL").to_numpy(zero_copy_only=False)[
        word_ids
    ]
    return Lexicon(
        normalize_to_letters(vocab), word_ids[has_letter], sums(has_letter, lengths)
    )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches, "text", BATCH_VOLUME):
        for language in batch["lang"].unique():
            lexicon = _build_letter_lexicon(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(lexicon.words, minlength=len(lexicon.spellings))
            counts = sum(
                np.bincount(
                    buckets, word_counts.repeat(ngrams_per_word), BUCKETS
                ).astype(float)
                for buckets, ngrams_per_word in _hash_ngrams(lexicon.spellings)
            )
            nonzero_buckets = np.flatnonzero(counts)
            lang = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {"lang": lang, "bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
            )


def _word_likelihoods(vocab: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    """Return word likelihoods, scaled so that each word's maximum is 1.

    There is one row per language and a final row for the uniform model.
    """
    likelihoods = np.zeros((len(log_ratios) + 1, len(vocab)), np.float32)
    sizes = pc.binary_length(vocab).to_numpy() + 1
    for chunk in chunk_slices(sizes, mixtures.CHUNK_CELLS // len(likelihoods)):
        scores = likelihoods[:, chunk]
        for buckets, ngrams_per_word in _hash_ngrams(vocab[chunk]):
            scores[:-1] += sums(log_ratios.take(buckets, axis=1), ngrams_per_word)
        # The n-gram orders are highly correlated, so average their scores instead of summing them.
        scores[:] = np.exp((scores - scores.max(axis=0)) / len(ORDERS)).clip(
            LEAST_LIKELIHOOD
        )
    return likelihoods


def _predict_batch(
    batch: pa.RecordBatch, labels: pa.Array, log_ratios: np.ndarray
) -> pa.RecordBatch:
    vocab, word_ids, lengths = _build_letter_lexicon(batch["text"])
    pred_idx = np.full(len(batch), len(log_ratios))
    score = np.zeros(len(batch))
    selected_shares = np.zeros((len(labels), len(batch)))

    scorable = np.flatnonzero(lengths * len(log_ratios))
    if len(scorable):
        doc_word_keys, counts = np.unique(
            parent_indices(lengths) << 32 | word_ids, return_counts=True
        )
        likelihoods = _word_likelihoods(vocab, log_ratios).take(
            doc_word_keys & 2**32 - 1, axis=1
        )
        distinct_counts = np.bincount(doc_word_keys >> 32)[scorable]
        shares, selected_shares[:, scorable] = mixtures.infer_proportions(
            likelihoods, distinct_counts, counts
        )
        known_shares = selected_shares[:-1, scorable]
        score[scorable] = known_shares.max(axis=0)
        pred_idx[scorable] = np.where(
            score[scorable] > 0, known_shares, shares[:-1]
        ).argmax(axis=0)

    doc_idx, lang_idx = np.nonzero(selected_shares.T)
    proportions = selected_shares[lang_idx, doc_idx]
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(batch)))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": lengths,
            "lang_pred": labels.take(pred_idx),
            "score": np.minimum(score, 1),
            "shares": pa.MapArray.from_arrays(
                offsets, labels.take(lang_idx), proportions
            ),
        }
    )
