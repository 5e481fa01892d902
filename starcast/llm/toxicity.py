"""Predict toxicity categories with a chain of linear classifiers.

A text's features are its words, their prefixes (as approximate stems) and any attached symbols.
The classifier chain (`starcast.llm.classifier_chain`) is trained on a bounded sample of labelled
documents. The model holds just one weight per informative feature, so each task scores its own
documents without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, min_by, xxhash64

from starcast.llm.arrays import (
    Batches,
    limit_batch_bytes,
    hash_strings,
    list_array,
    parent_indices,
    runs,
    flatten_lists,
)
from starcast.llm.classifier_chain import (
    FEATURE_BITS,
    NUM_FOLDS,
    ChainLink,
    SparseRows,
    fit_chain,
    predict_chain,
)
from starcast.llm.corpus import semi_join, materialize_compact, select_texts
from starcast.llm.near_dedup import SimilarityConfig, find_near_duplicates
from starcast.llm.words import LETTER_CLASS, normalize_to_letters, build_lexicon
from starcast.sources.workspace import Scratch

# Training sample limits: the document count and the sum of per-document distinct feature counts.
MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_FEATURES = 8_000_000

# Use short shingles so that texts of about 20 words that differ by one are still near-duplicates.
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=2)

STEM_LENGTHS = (4, 5, 7)

BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one link per category, in prediction order."""

    categories: list[str]
    links: list[ChainLink]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_rows: int = MAX_SAMPLE_ROWS,
        max_features: int = MAX_SAMPLE_FEATURES,
    ) -> Self:
        """Train on `labels`, which has `doc_id` and one 0/1 column per category.

        Samples the labelled documents with the lowest id hashes, up to `max_rows` and
        `max_features`, without truncating their text. Before these limits apply, each near-duplicate
        cluster is reduced to one document per label combination, so it can neither dominate the
        sample nor make its ordinary words look predictive. A null label is ignored for its own
        category only, and conflicting labels for the same text resolve to positive. A category with
        no labels gets probability 0.5 for every text.
        """
        with Scratch():
            sample = _sample_training_data(
                docs, labels, categories, max_rows, max_features
            )
        features = SparseRows(*flatten_lists(sample["features"].combine_chunks()))
        targets = np.column_stack([column.to_numpy() for column in sample.columns[2:]])
        return cls(
            list(categories),
            fit_chain(features, targets, sample["draw"].to_numpy() % NUM_FOLDS),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Score each full text and return `(doc_id, probabilities)`, with a map keyed by category.

        A null or empty text has no features and gets the chain's base rates. Rows with a null
        `doc_id` are dropped, the rest are deduplicated on `doc_id`, and extra columns are ignored.
        Empty input produces an empty result.
        """
        links = self.links
        selected_features = np.concatenate([link.features for link in links])

        def score_batches(batches: Batches) -> Batches:
            for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
                probs = predict_chain(
                    links, _features(batch["text"], selected_features)
                )
                prob_lists = list_array(probs.ravel(), np.full(len(batch), len(links)))
                yield pa.record_batch({"doc_id": batch["doc_id"], "found": prob_lists})

        scored = select_texts(docs).mapInArrow(
            score_batches, "doc_id long, found array<double>"
        )
        by_category = map_from_arrays(lit(self.categories), "found")
        return scored.select("doc_id", by_category.alias("probabilities"))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_features: int,
) -> pa.Table:
    """Return `features`, `draw` (the id hash) and one label per category, sorted by `draw`."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    binary_labels = [
        (col(name).cast("double") > 0).cast("double") for name in categories
    ]
    doc_id = col("doc_id").cast("long")
    id_hash = xxhash64("doc_id")
    doc_labels = (
        labels.select(doc_id, *binary_labels)
        .toDF("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
    )
    doc_labels = materialize_compact(doc_labels.groupBy("doc_id").agg(*label_aggs))
    labelled_docs = materialize_compact(
        semi_join(select_texts(docs), doc_labels.select("doc_id"))
    )

    # Keep near-duplicates whose labels differ, since the edit may be what determines the label.
    clusters = find_near_duplicates(labelled_docs, NEAR_DUPLICATE_SIMILARITY).join(
        doc_labels, "doc_id"
    )
    deduplicated = clusters.groupBy("class_id", *label_cols).agg(
        min_by("doc_id", id_hash).alias("doc_id")
    )
    sampled = materialize_compact(
        deduplicated.select("doc_id", *label_cols).orderBy(id_hash).limit(max_rows)
    )

    def featurize(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
            features = list_array(*_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    sampled_docs = semi_join(labelled_docs, sampled.select("doc_id"))
    examples = sampled_docs.mapInArrow(
        featurize, "doc_id long, features array<int>"
    ).join(sampled, "doc_id")
    examples = materialize_compact(
        examples.groupBy("features").agg(F.min(id_hash).alias("draw"), *label_aggs)
    )

    sizes = examples.select("draw", F.size("features")).toArrow().sort_by("draw")
    over_limit = sizes["draw"].to_numpy()[np.cumsum(sizes[1].to_numpy()) > max_features]
    within_limit = (
        examples.where(col("draw") < int(over_limit[0]))
        if len(over_limit)
        else examples
    )
    return within_limit.toArrow().sort_by("draw")


def _features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> SparseRows:
    """Extract each text's distinct hashed features, optionally limited to `selected_features`."""
    vocab, word_indices, word_counts = build_lexicon(texts)
    letters = normalize_to_letters(vocab)
    stems = [pc.utf8_slice_codeunits(letters, 0, size) for size in STEM_LENGTHS]
    symbols = pc.replace_substring_regex(vocab, rf"[{LETTER_CLASS}\pN]+", "")

    row_ids = parent_indices(word_counts) << FEATURE_BITS
    key_arrays = []
    for terms in (letters, *stems, symbols):
        feature_ids = (hash_strings(terms) >> 64 - FEATURE_BITS).view(np.int64)
        keep_mask = pc.binary_length(terms).to_numpy() > 0
        if selected_features is not None:
            keep_mask &= np.isin(feature_ids, selected_features, kind="table")
        positions = np.flatnonzero(keep_mask[word_indices])
        key_arrays.append(row_ids[positions] | feature_ids[word_indices[positions]])

    packed_keys = np.sort(np.concatenate(key_arrays))
    row_ids, features = np.divmod(packed_keys[runs(packed_keys)[0]], 2**FEATURE_BITS)
    return SparseRows(
        features.astype(np.int32), np.bincount(row_ids, minlength=len(word_counts))
    )
