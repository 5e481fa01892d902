"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax.

A symbol is a path of `NUM_LEVELS` choices with `BRANCHING_FACTOR` outcomes each, and its
probability is the product of the choice probabilities (Goodman, 2001). The first two choices select
the bin, and the rest select the symbol within it. Each choice is a softmax over the log prior plus
one row of weights per feature. A feature is an n-gram or skip-gram of the preceding context, hashed
together with the softmax ID to select its row (Mikolov et al., 2011).

`words` holds a 32-bit word ID for each position in the sequences. If it is omitted, the symbols are
used as word IDs. The preceding bins are also features, and act as a backoff for words that are too
rare to have well-trained weights.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

CHOICE_BITS = 5
BRANCHING_FACTOR = 2**CHOICE_BITS
NUM_LEVELS = 4
NUM_SYMBOLS = BRANCHING_FACTOR**NUM_LEVELS
NUM_BINS = BRANCHING_FACTOR**2
SYMBOLS_PER_BIN = NUM_SYMBOLS // NUM_BINS

# Padding value for context positions before the start of a sequence.
BOUNDARY = 0


class FeatureTemplate(NamedTuple):
    """A feature type: the words or bins at the given `distances`, used at the given `levels`."""

    source: str
    distances: tuple[int, ...]
    levels: tuple[int, ...] = (0, 1)


FEATURE_TEMPLATES = (
    FeatureTemplate("words", (1,)),
    FeatureTemplate("words", (1, 2)),
    FeatureTemplate("words", (2,)),
    FeatureTemplate("words", (3,)),
    FeatureTemplate("bins", (1,)),
    FeatureTemplate("bins", (2,)),
    FeatureTemplate("words", (1,), levels=(2, 3)),
)

ROW_BITS = 15
WEIGHTS_SHAPE = (len(FEATURE_TEMPLATES), 2**ROW_BITS, BRANCHING_FACTOR)

# The precision of the Gaussian prior on each weight, per update.
L2_PENALTY = 8.0

# Hash features for `CHUNK_SIZE` symbols at a time, and fetch rows in batches that fit in CPU cache.
CHUNK_SIZE = 2**13
ROWS_PER_FETCH = 2**11

# Multiplying by this matrix computes cumulative sums several times faster than `cumsum`.
_CUMSUM_MATRIX = np.tril(np.ones((BRANCHING_FACTOR, BRANCHING_FACTOR), np.float32))


class _LevelChoices(NamedTuple):
    """The choices at one level: positions, softmax IDs, outcomes and weight rows by template."""

    level: int
    places: np.ndarray | slice
    softmax: np.ndarray
    outcome: np.ndarray
    rows: dict[int, np.ndarray]


class Predictor:
    """Evaluates the model for the given `weights` and `prior`, the frequency of each symbol."""

    def __init__(self, weights: np.ndarray, prior: np.ndarray) -> None:
        # Exponentiate the weights once to avoid an `exp` per token and outcome.
        self._factors = _cache_aligned_copy(np.exp(weights))
        self._is_trained = weights.any()
        self._buffers = _cache_aligned_copy(
            np.zeros((2, ROWS_PER_FETCH, BRANCHING_FACTOR))
        )
        self._priors, self._is_open = [], []
        for level in range(NUM_LEVELS):
            mass = prior.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(
                axis=2
            )
            probs = mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)
            self._priors.append(_cache_aligned_copy(np.maximum(probs, 1e-20)))
            self._is_open.append(np.count_nonzero(mass, axis=1) > 1)

    def gains(
        self, symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 ratio of each symbol's conditional probability to its prior."""
        ratios = np.ones(len(symbols))
        for choices in self._choices(symbols, lengths, words):
            outcome_factors, normalizers = np.empty(
                (2, len(choices.outcome)), np.float32
            )
            for batch, factors, priors in self._fetch(choices):
                outcome_factors[batch] = factors.take(
                    np.arange(0, factors.size, BRANCHING_FACTOR)
                    + choices.outcome[batch]
                )
                np.einsum("ij,ij->i", factors, priors, out=normalizers[batch])
            ratios[choices.places] *= outcome_factors / normalizers
        return np.log10(ratios)

    def tally(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        counts: np.ndarray,
        words: np.ndarray | None = None,
    ) -> None:
        """Add each weight's observed count to `counts[0]` and its expected count to `counts[1]`.

        Sampling one outcome per softmax gives an unbiased estimate of the expectation, so a token
        updates two cells rather than a whole row. Sampling is seeded from the sequence alone.
        """
        seeds = mix64(
            concat_ranges(lengths.astype(np.int64) << 32, lengths).view(np.uint64)
        )
        cells_by_template = [[] for _ in FEATURE_TEMPLATES]
        for choices in self._choices(symbols, lengths, words):
            hashes = seeds[choices.places] + sum(choices.rows.values()).view(np.uint64)
            uniforms = (mix64(hashes) >> 41).astype(np.int32).astype(np.float32) / 2**23
            outcomes = np.array(
                [choices.outcome, self._draw(choices, uniforms)], np.int32
            )
            for template_id, rows in choices.rows.items():
                cells_by_template[template_id].append(
                    rows.astype(np.int32) * BRANCHING_FACTOR + outcomes
                )

        for template_id, chunks in enumerate(cells_by_template):
            for count_type, totals in enumerate(counts[:, template_id]):
                for cells in chunks:
                    np.add.at(
                        totals.reshape(-1), cells[count_type], totals.dtype.type(1)
                    )

    def _draw(self, choices: _LevelChoices, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outcome per softmax from `uniforms` by inverse transform sampling."""
        sampled = np.empty(len(uniforms), np.uint8)
        for batch, scores, priors in self._fetch(choices):
            scores *= priors
            # Transpose so NumPy's inner loops run over the choices, not the short outcome axis.
            cumulative = _CUMSUM_MATRIX @ scores.T
            is_below_threshold = cumulative <= uniforms[batch] * cumulative[-1]
            is_below_threshold.view(np.uint8).sum(
                axis=0, dtype=np.uint8, out=sampled[batch]
            )
        return sampled & BRANCHING_FACTOR - 1

    def _fetch(
        self, choices: _LevelChoices
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's slice, and the combined feature factor and prior of each outcome.

        Both arrays are reused buffers that the next iteration overwrites.
        """
        (first_template_id, first_rows), *other_templates = choices.rows.items()
        for start in range(0, len(choices.outcome), ROWS_PER_FETCH):
            batch = slice(start, start + ROWS_PER_FETCH)
            factors, buffer = self._buffers[:, : len(choices.outcome) - start]
            if self._is_trained:
                # Rows are always in range; "clip" avoids the copy of `out` made in the default mode.
                self._factors[first_template_id].take(
                    first_rows[batch], 0, factors, "clip"
                )
                for template_id, rows in other_templates:
                    factors *= self._factors[template_id].take(
                        rows[batch], 0, buffer, "clip"
                    )
            else:
                factors.fill(1)
            self._priors[choices.level].take(choices.softmax[batch], 0, buffer, "clip")
            yield batch, factors, buffer

    def _choices(
        self, symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray | None
    ) -> Iterator[_LevelChoices]:
        """Yield the choices with more than one possible outcome, by level and then by chunk.

        Fetching rows from memory is the main cost. A single level uses far fewer distinct rows
        than all levels combined, so this order improves the cache hit rate.
        """
        sources = {
            "words": symbols if words is None else words,
            "bins": symbols // SYMBOLS_PER_BIN,
        }
        lagged = {
            name: _lagged_values(values, lengths) for name, values in sources.items()
        }
        for level, start in product(
            range(NUM_LEVELS), range(0, len(symbols), CHUNK_SIZE)
        ):
            positions = slice(start, start + CHUNK_SIZE)
            path = symbols[positions].astype(np.int64) >> CHOICE_BITS * (
                NUM_LEVELS - 1 - level
            )
            if not (
                is_branching := self._is_open[level].take(path >> CHOICE_BITS)
            ).all():
                branching_indices = np.flatnonzero(is_branching)
                positions = start + branching_indices
                path = path.take(branching_indices)

            templates = {
                i: template
                for i, template in enumerate(FEATURE_TEMPLATES)
                if level in template.levels
            }
            contexts = np.empty((len(templates), len(path)), np.int64)
            for context, (source, (first_distance, *other_distances), _) in zip(
                contexts, templates.values()
            ):
                context[:] = lagged[source][first_distance][positions]
                for distance in other_distances:
                    context[:] = context << 32 | lagged[source][distance][positions]
            softmax_ids = path >> CHOICE_BITS
            outcomes = path & BRANCHING_FACTOR - 1
            rows = feature_rows(contexts, level, softmax_ids)
            yield _LevelChoices(
                level, positions, softmax_ids, outcomes, dict(zip(templates, rows))
            )


def feature_rows(
    contexts: np.ndarray, level: int, softmax_ids: np.ndarray
) -> np.ndarray:
    """Hash each context with its level and softmax ID to a row index in the weight table."""
    keys = contexts * (NUM_SYMBOLS + 1)
    keys += softmax_ids * NUM_LEVELS + level
    hashes = keys.view(np.uint64)
    hashes *= GOLDEN_GAMMA
    hashes >>= 64 - ROW_BITS
    return hashes.view(np.int64)


def gradient_step(
    weights: np.ndarray, counts: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Return the weights after one gradient ascent step on the L2-penalized log-likelihood.

    `counts` is the summed output of `Predictor.tally`. Each gradient is divided by a curvature
    estimate, so rare and frequent features get similar step sizes and no weight changes by much
    more than twice `learning_rate`. Weights with zero counts are unchanged.
    """
    observed, expected = counts
    gradient = np.where(
        observed + expected > 0, observed - expected - L2_PENALTY * weights, 0
    )
    return (
        weights + learning_rate * gradient / ((observed + expected) / 2 + L2_PENALTY)
    ).astype(np.float32)


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a cache-aligned copy, so that fetching a row reads two cache lines, not three."""
    buffer = np.empty(table.size + BRANCHING_FACTOR, np.float32)
    aligned = buffer[-buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR :][
        : table.size
    ].reshape(table.shape)
    aligned[:] = table
    return aligned


def _lagged_values(values: np.ndarray, lengths: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distance to `values` lagged by it within each sequence, padded with `BOUNDARY`."""
    starts = lengths_to_offsets(lengths)[:-1]
    lagged = {0: values}
    for distance in range(
        1, max(max(template.distances) for template in FEATURE_TEMPLATES) + 1
    ):
        lagged[distance] = np.roll(lagged[distance - 1], 1)
        lagged[distance][starts] = BOUNDARY
    return lagged
