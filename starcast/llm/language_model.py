"""Score texts with a hashed maximum-entropy language model that is trained on the cluster.

The vocabulary is exact and stays in a DataFrame, regardless of size. It is sorted alphabetically,
which keeps inflections of a word together, and split into bins of roughly equal total frequency.
The most frequent words get dedicated bins. A word's symbol combines its bin with a hash of all its
bytes, and `starcast.llm.maxent` predicts that symbol from the preceding words. Words that collide
on a symbol split its probability in proportion to their add-one counts. An out-of-vocabulary word
gets its add-one probability in any context. The untrained model is therefore the add-one smoothed
unigram model.

Training runs one epoch of mini-batch stochastic gradient ascent. Tasks only sum integer counts, so
the result does not depend on the number of executors or on task retries. Weight updates also run
on the executors, block by block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log10,
    log2,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from starcast.llm import maxent
from starcast.llm.array_sums import reduce_counts
from starcast.llm.arrays import (
    Batches,
    binary_array,
    limit_batch_bytes,
    flatten_bytes,
    hash_strings,
    list_array,
    prefix_sort_keys,
    sums,
)
from starcast.llm.corpus import lean_settings, materialize_compact, select_texts
from starcast.llm.words import Lexicon, build_lexicon
from starcast.operators.joins import lookup
from starcast.operators.ordering import add_running_total
from starcast.sources.workspace import Scratch

# One learning rate per mini-batch. The features overlap, so a full step would overshoot.
LEARNING_RATES = (0.4, 0.4, 0.3, 0.2)

# End-of-text token. The empty string cannot collide with a word and sorts before all of them.
END_TOKEN = ""

# Count and length limits for the frequent words that are broadcast. All other words are joined.
MAX_COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 64

# A training task emits one count per weight it touches, so use large tasks to amortize that cost.
TOKENS_PER_TASK = 5_000_000

BATCH_BYTES = 2**22

SCORED_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, gain double, "
    "rare array<struct<word: string, gain: float>>"
)

# Number of most frequent words that get their own bin, shared only by words with the same prefix.
DEDICATED_BINS = maxent.NUM_BINS // 8

TOKEN_DTYPE = np.dtype([("bin", "<u2"), ("word", "<u4")])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds `(word, n)` counts; `common` holds the most frequent."""

    vocabulary: DataFrame
    common: pa.Table
    train_tokens: int
    distinct_tokens: int
    bin_starts: np.ndarray
    symbol_counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_common_words: int = MAX_COMMON_WORDS) -> Self:
        """Train on every token of every document. Empty input produces an untrained model.

        Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
        `max_common_words` limits how many word counts are broadcast rather than joined.
        """
        corpus = select_texts(docs)
        partial_counts = corpus.mapInArrow(_count_words, "word string, n long")
        vocabulary = materialize_compact(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        num_tokens, vocab_size = vocabulary.agg(
            coalesce(F.sum("n"), lit(0)), F.count("*")
        ).first()

        common = _most_frequent_words(vocabulary, max_common_words)
        bin_starts = _compute_bin_starts(vocabulary)
        symbol_counts = _count_symbols(vocabulary, bin_starts)
        weights = _train(corpus, num_tokens, bin_starts, symbol_counts)
        return cls(
            vocabulary,
            common,
            num_tokens,
            vocab_size,
            bin_starts,
            symbol_counts,
            weights,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, base_score, score)` for each document's full text.

        `score` is the log10 probability of the text, and `base_score` is its log10 probability
        under the add-one unigram model. `n_known` counts the in-vocabulary tokens. A null or empty
        text is scored as a single end token. Rows with a null `doc_id` are dropped, duplicate IDs
        are deduplicated, other columns are ignored, and empty input returns no rows.
        """
        model_state = (self.common, self.bin_starts, self.symbol_counts, self.weights)
        shared = docs.sparkSession.sparkContext.broadcast(model_state)
        scored = materialize_compact(
            select_texts(docs).mapInArrow(
                partial(_score_common_words, shared), SCORED_SCHEMA
            )
        )

        rare_tokens = lookup(
            scored.select("doc_id", inline("rare")), self.vocabulary, ["word"]
        )
        rare_totals = rare_tokens.groupBy("doc_id").agg(
            F.count("*").alias("rare_n_known"),
            F.sum(log10(col("n") + 1)).alias("rare_log_counts"),
            F.sum("gain").alias("rare_gain"),
        )

        def add_rare_total(name: str) -> Column:
            return col(name) + coalesce(f"rare_{name}", lit(0))

        log_normalizer = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = add_rare_total("log_counts") - col("n_tokens") * log_normalizer
        return scored.join(rare_totals, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            add_rare_total("n_known").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + add_rare_total("gain")).alias("score"),
        )


def encode(words: pa.Array, bin_starts: np.ndarray) -> np.ndarray:
    """Encode each word as a `TOKEN_DTYPE` record of its bin and a hash of all its bytes."""
    tokens = np.empty(len(words), TOKEN_DTYPE)
    tokens["bin"] = np.searchsorted(bin_starts, prefix_sort_keys(words), "right")
    tokens["word"] = hash_strings(words) >> 32
    return tokens


def tokens_to_symbols(tokens: np.ndarray) -> np.ndarray:
    """Map `TOKEN_DTYPE` records to the symbols that the model predicts."""
    bin_offsets = tokens["bin"].astype(np.uint32) * maxent.SYMBOLS_PER_BIN
    return bin_offsets + tokens["word"] % maxent.SYMBOLS_PER_BIN


def _compute_bin_starts(vocabulary: DataFrame) -> np.ndarray:
    """Return the first sort key of each bin from bin 1 on. Bin 0 is reserved for the end token."""

    def collect_sort_keys(df: DataFrame) -> np.ndarray:
        prefixes = df.select(substring(col("word").cast("binary"), 1, 8)).collect()
        return prefix_sort_keys(
            pa.array([prefix for (prefix,) in prefixes], pa.binary())
        )

    n = col("n")
    top_words = vocabulary.orderBy(n.desc(), "word").limit(DEDICATED_BINS)
    top_keys = collect_sort_keys(top_words)
    starts = np.union1d(top_keys, np.append(top_keys + 1, np.uint64([0, 1])))
    with Scratch(), lean_settings(vocabulary.sparkSession):
        other_words = vocabulary.join(broadcast(top_words), "word", "left_anti")
        other_words, total_count = add_running_total(other_words, ["word"], n, "so_far")
        tokens_per_bin = total_count // (maxent.NUM_BINS - len(starts)) + 1
        return np.union1d(
            starts,
            collect_sort_keys(other_words.where(col("so_far") % tokens_per_bin < n)),
        )[1:]


def _count_symbols(vocabulary: DataFrame, bin_starts: np.ndarray) -> np.ndarray:
    """Sum the add-one word counts by symbol."""

    def count_partition(batches: Batches) -> np.ndarray:
        totals = np.zeros((1, maxent.NUM_SYMBOLS), np.int64)
        for batch in batches:
            symbols = tokens_to_symbols(encode(batch["word"], bin_starts))
            np.add.at(totals[0], symbols, batch["n"].to_numpy() + 1)
        return totals

    num_tasks = len(vocabulary.inputFiles())
    blocks = reduce_counts(
        vocabulary,
        count_partition,
        lambda _, total: total.astype(np.float32),
        num_tasks,
    )
    return _write_blocks(np.zeros(maxent.NUM_SYMBOLS, np.float32), blocks)


def _write_blocks(target: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Write the blocks from `reduce_counts` into `target` at their offsets and return it."""
    with lean_settings(blocks.sparkSession):
        for start, values in zip(*blocks.toArrow().columns):
            block = np.frombuffer(values.as_buffer(), target.dtype)
            target.reshape(-1)[start.as_py() :][: len(block)] = block
    return target


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` most frequent words, using a histogram of at most 1,024 buckets."""
    bucket_col = floor(16 * log2("n"))
    short_words = vocabulary.where(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    min_bucket, num_words = math.inf, 0
    for bucket, count in sorted(
        short_words.groupBy(bucket_col).count().collect(), reverse=True
    ):
        num_words += count
        if num_words > limit:
            break
        min_bucket = bucket
    return short_words.where(bucket_col >= min_bucket).toArrow().combine_chunks()


def _train(
    corpus: DataFrame,
    num_tokens: int,
    bin_starts: np.ndarray,
    symbol_counts: np.ndarray,
) -> np.ndarray:
    def encode_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
            batch_vocab, word_ids, lengths = _tokenize(batch["text"])
            packed = binary_array(
                encode(batch_vocab, bin_starts).take(word_ids), lengths
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": packed})

    weights = np.zeros(maxent.WEIGHTS_SHAPE, np.float32)
    num_tasks = max(math.ceil(num_tokens / len(LEARNING_RATES) / TOKENS_PER_TASK), 1)
    with Scratch():
        encoded = materialize_compact(
            corpus.mapInArrow(encode_batches, "doc_id long, tokens binary")
        )
        for step, rate in enumerate(LEARNING_RATES):
            mini_batch = encoded.where(
                pmod(xxhash64("doc_id"), lit(len(LEARNING_RATES))) == step
            )
            broadcast_model = corpus.sparkSession.sparkContext.broadcast(
                (weights, symbol_counts)
            )
            count_fn, update_fn = partial(_accumulate_counts, broadcast_model), partial(
                _update_weights, broadcast_model, rate
            )
            _write_blocks(
                weights,
                reduce_counts(
                    mini_batch.coalesce(num_tasks), count_fn, update_fn, num_tasks
                ),
            )
            broadcast_model.destroy(blocking=True)
    return weights


def _accumulate_counts(model: Broadcast, batches: Batches) -> np.ndarray:
    predictor = maxent.Predictor(*model.value)
    counts = np.zeros((2, *maxent.WEIGHTS_SHAPE), np.uint32)
    for batch in limit_batch_bytes(
        batches, "tokens", BATCH_BYTES // 8 * TOKEN_DTYPE.itemsize
    ):
        data, byte_lengths = flatten_bytes(batch["tokens"])
        tokens = data.view(TOKEN_DTYPE)
        predictor.tally(
            tokens_to_symbols(tokens),
            byte_lengths // TOKEN_DTYPE.itemsize,
            counts,
            tokens["word"],
        )
    return counts.reshape(2, -1)


def _update_weights(
    model: Broadcast, rate: float, start: int, counts: np.ndarray
) -> np.ndarray:
    weights, _ = model.value
    return maxent.gradient_step(
        weights.ravel()[start : start + counts.shape[1]], counts, rate
    )


def _tokenize(texts: pa.Array) -> Lexicon:
    """Split texts into lowercase words and append `END_TOKEN` to each text."""
    batch_vocab, word_ids, lengths = build_lexicon(pc.ascii_lower(texts))
    terminated_ids = np.insert(word_ids, np.cumsum(lengths), len(batch_vocab))
    return Lexicon(
        pa.concat_arrays([batch_vocab, pa.array([END_TOKEN])]),
        terminated_ids,
        lengths + 1,
    )


def _count_words(batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches, "text", 4 * BATCH_BYTES):
        batch_vocab, word_ids, _ = _tokenize(batch["text"])
        yield pa.record_batch({"word": batch_vocab, "n": np.bincount(word_ids)})


def _build_word_lookup(known_words: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that maps words to their indices in `known_words`, or -1 if absent.

    `known_words` is hashed only once. If two of its words have a hash collision, one is reported
    as absent, and its count falls back to the join used for rare words.
    """
    hashes, positions = np.unique(hash_strings(known_words), return_index=True)
    hash_index, positions = pd.Index(hashes), np.append(positions, -1)

    def find_indices(words: pa.Array) -> np.ndarray:
        candidates = positions[hash_index.get_indexer(hash_strings(words))]
        is_match = pc.equal(
            known_words.take(pa.array(candidates, mask=candidates < 0)), words
        ).fill_null(False)
        return np.where(is_match.to_numpy(zero_copy_only=False), candidates, -1)

    return find_indices


def _score_common_words(shared: Broadcast, batches: Batches) -> Batches:
    """Sum per-document scores for the broadcast words, and list the other tokens in `rare`."""
    common, bin_starts, symbol_counts, weights = shared.value
    predictor = maxent.Predictor(weights, symbol_counts)
    log_counts = np.append(np.log10(common["n"].to_numpy() + 1), 0)
    find_indices = _build_word_lookup(common["word"].combine_chunks())
    for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
        batch_vocab, word_ids, lengths = _tokenize(batch["text"])
        tokens = encode(batch_vocab, bin_starts).take(word_ids)
        gains = predictor.gains(tokens_to_symbols(tokens), lengths, tokens["word"])
        common_indices = find_indices(batch_vocab).take(word_ids)
        is_common = common_indices >= 0
        rare = {
            "word": batch_vocab.take(word_ids[~is_common]),
            "gain": gains[~is_common].astype(np.float32),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": sums(is_common, lengths),
                "log_counts": sums(log_counts[common_indices], lengths),
                "gain": sums(gains * is_common, lengths),
                "rare": list_array(
                    pa.record_batch(rare).to_struct_array(), sums(~is_common, lengths)
                ),
            }
        )
