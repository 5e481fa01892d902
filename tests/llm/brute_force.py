"""Brute-force reference implementations of the corpus operators.

Throughout, `texts` maps document IDs to strings or None.
"""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa

from starcast.llm import language_model, maxent
from starcast.llm.arrays import GOLDEN_GAMMA

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_counts(text, shingle_size=5):
    tokens = words((text or "").lower())
    starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    return Counter(tuple(tokens[start : start + shingle_size]) for start in starts)


def weighted_jaccard(left, right):
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    union = left.total() + right.total() - intersection
    return intersection / union if union else 1.0


def near_duplicate_clusters(texts, threshold=0.8):
    """Map each document ID to the minimum ID in its connected component of similar texts."""
    bags = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (
            clusters[a] != clusters[b]
            and weighted_jaccard(bags[a], bags[b]) >= threshold
        ):
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def remove_duplicate_spans(texts, window_size=100):
    """Map each document ID to (removed spans, remaining bytes)."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result


def find_known_secrets(text):
    """Return `(kind, start, end)` for each detected secret, sorted by start offset."""
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(train_texts, texts):
    """Map each document ID to (token count, in-vocabulary token count, log10 probability).

    Probabilities use add-one smoothing.
    """

    def tokenize(text):
        return [*words((text or "").translate(ASCII_LOWER)), None]

    counts = Counter(token for text in train_texts.values() for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, text in texts.items()
    }


def log_probabilities(model, train_texts, texts):
    """Map each document ID to its log10 probability, evaluating one softmax at a time.

    Reuses the model's hashes and weights.
    """

    def tokenize(text):
        return [*words((text or "").translate(ASCII_LOWER)), language_model.END_TOKEN]

    def encode_tokens(tokens):
        encoded = language_model.encode(pa.array(tokens), model.bin_starts)
        history = {"words": encoded["word"].tolist(), "bins": encoded["bin"].tolist()}
        return language_model.tokens_to_symbols(encoded).tolist(), history

    counts = Counter(token for text in train_texts.values() for token in tokenize(text))
    vocab_mass = counts.total() + len(counts)
    node_mass = Counter()
    for count, symbol in zip(counts.values(), encode_tokens(list(counts))[0]):
        for height in range(maxent.NUM_LEVELS):
            node_mass[height, symbol // maxent.BRANCHING_FACTOR**height] += count + 1

    def branch_probability(symbol, history, pos, level):
        height = maxent.NUM_LEVELS - 1 - level
        parent, branch = divmod(
            symbol // maxent.BRANCHING_FACTOR**height, maxent.BRANCHING_FACTOR
        )
        odds = np.array(
            [
                node_mass[height, parent * maxent.BRANCHING_FACTOR + k]
                for k in range(maxent.BRANCHING_FACTOR)
            ]
        )
        for table, (source, distances, levels) in zip(
            model.weights, maxent.FEATURE_TEMPLATES
        ):
            context = np.zeros(1, np.int64)
            for distance in distances:
                context = context << 32 | (
                    history[source][pos - distance] if distance <= pos else 0
                )
            if level in levels:
                odds = odds * np.exp(
                    table[maxent.feature_rows(context, level, parent)[0]]
                )
        return odds[branch] / odds.sum()

    def log_probability(tokens):
        symbols, history = encode_tokens(tokens)
        total = -len(tokens) * math.log10(vocab_mass + 1)
        for pos, (token, symbol) in enumerate(zip(tokens, symbols)):
            if token in counts:
                branch_probs = [
                    branch_probability(symbol, history, pos, level)
                    for level in range(maxent.NUM_LEVELS)
                ]
                emission_prob = (counts[token] + 1) / node_mass[0, symbol]
                total += math.log10(
                    vocab_mass * math.prod(branch_probs) * emission_prob
                )
        return total

    return {doc_id: log_probability(tokenize(text)) for doc_id, text in texts.items()}


def chain_probabilities(x_train, labels, folds, x_test):
    """Fit a classifier chain on dense binary features and predict probabilities for `x_test`.

    The result has one column per category.
    """

    def sigmoid(logits):
        return 1 / (1 + np.exp(-logits))

    def fit(x, chain_features, target):
        positives, totals = target @ x, x.sum(axis=0)
        base_rate = (positives.sum() + 0.5) / (totals.sum() + 1)
        negatives = totals - positives
        log_ratios = np.log(
            (positives + base_rate)
            / (negatives + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
        cells = [(positives, base_rate), (negatives, 1 - base_rate)]
        g_statistic = 2 * sum(
            n * np.log(n.clip(1) / (totals * rate)) for n, rate in cells
        )
        selected = (g_statistic >= 14) & (log_ratios > 0)

        def build_design_matrix(features, previous_probs):
            return np.column_stack(
                [features[:, selected], previous_probs, np.ones(len(features))]
            )

        matrix = build_design_matrix(x, chain_features)
        num_extra_columns = chain_features.shape[1] + 1
        prior = [*0.4 * log_ratios[selected], *[0] * num_extra_columns]
        ridge = [*4 / log_ratios[selected] ** 2, *[0.1] * num_extra_columns]
        weights = np.zeros(len(prior))
        for i in list(range(len(prior))) * 3000:
            column = matrix[:, i]
            gradient = column @ (target - sigmoid(matrix @ weights))
            gradient -= ridge[i] * (weights[i] - prior[i])
            weights[i] += gradient / (column @ column / 4 + ridge[i])
            weights[: selected.sum()] = weights[: selected.sum()].clip(0)
        return lambda features, previous_probs: sigmoid(
            build_design_matrix(features, previous_probs) @ weights
        )

    train_probs = np.empty((len(x_train), 0))
    test_probs = np.empty((len(x_test), 0))
    for target in labels.T:
        out_of_fold_probs = np.empty(len(x_train))
        for holdout in (folds == fold for fold in set(folds)):
            out_of_fold_probs[holdout] = fit(
                x_train[~holdout], train_probs[~holdout], target[~holdout]
            )(x_train[holdout], train_probs[holdout])
        test_probs = np.column_stack(
            [test_probs, fit(x_train, train_probs, target)(x_test, test_probs)]
        )
        train_probs = np.column_stack([train_probs, out_of_fold_probs])
    return test_probs


def language_shares(examples, texts):
    """Map each document ID to its language proportions, trained on `(text, language)` examples.

    Only supports texts whose words consist of lowercase letters.
    """

    def hash_ngrams(word):
        data = f" {word} ".encode()
        ngrams = [data[i : i + n] for n in (2, 3, 4) for i in range(len(data) - n + 1)]
        return [
            int.from_bytes(ngram, "little") * int(GOLDEN_GAMMA) % 2**64 >> 48
            for ngram in ngrams
        ]

    counts = {}
    for text, language in sorted(examples, key=lambda example: example[1]):
        counts.setdefault(language, Counter()).update(
            b for w in words(text) for b in hash_ngrams(w)
        )
    languages = [*counts, "und"]
    mean_counts = {lang: counter.total() / 2**16 for lang, counter in counts.items()}

    def compute_likelihoods(word):
        ratios = [
            [
                0.99 * counts[lang][b] / mean_counts[lang] + 0.01
                for b in hash_ngrams(word)
            ]
            for lang in counts
        ]
        likelihoods = np.array([*map(math.prod, ratios), 1]) ** (1 / 3)
        return np.maximum(likelihoods / likelihoods.max(), 1e-6)

    def run_em(likelihoods):
        shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
        for _ in range(10):
            totals = sum(
                row * shares / (row @ shares) for row in likelihoods
            ) + 0.5 / len(shares)
            shares = totals / totals.sum()
        return shares

    def select_best_mixture(text):
        likelihoods = np.array([compute_likelihoods(word) for word in words(text)])
        ranking = np.argsort(-run_em(likelihoods), kind="stable")
        candidates = []
        for size in range(1, len(languages) + 1):
            shares = run_em(subset := likelihoods[:, ranking[:size]])
            score = np.log(subset @ shares).sum() - size * (
                math.log1p(len(subset)) + 0.05 * len(subset)
            )
            candidates.append(
                (score, {languages[i]: share for i, share in zip(ranking, shares)})
            )
        return max(candidates, key=lambda candidate: candidate[0])[1]

    return {doc_id: select_best_mixture(text) for doc_id, text in texts.items()}


def contamination(texts, items, ngram_size=10):
    """Map each document ID to (word count, contaminated word positions, matched item IDs).

    `items` holds benchmark `(id, text)` pairs.
    """

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - ngram_size + 1, min(len(tokens), 1))):
            ngram_index.setdefault(
                tuple(tokens[start : start + ngram_size]), set()
            ).add(item_id)

    result = {}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[start : start + length])) in ngram_index:
                    matched_positions |= set(range(start, start + length))
                    matched_items |= ngram_index[ngram] - {None}
        result[doc_id] = len(tokens), sorted(matched_positions), sorted(matched_items)
    return result


def text_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def jensen_shannon_distance(left, right):
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities if p)

    mixture = [(p + q) / 2 for p, q in zip(left, right)]
    return math.sqrt(max(entropy(mixture) - (entropy(left) + entropy(right)) / 2, 0))


def periodic_runs(tokens, min_length=12):
    """Find `(start, length, period)` runs by exhaustive search, sorted by start and period."""
    token_ids = {token: i for i, token in enumerate(tokens)}
    symbols = np.array([token_ids[token] for token in tokens])
    periods = {}
    for period in range(1, len(tokens) // 2 + 1):
        match_mask = (symbols[:-period] == symbols[period:]).tobytes()
        for match in re.finditer(b"\1+", match_mask):
            if (length := len(match[0]) + period) >= max(min_length, 2 * period):
                periods.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(tokens, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(token for i, token in enumerate(tokens) if i not in dropped)


def k_means(vectors, k, rounds=10, seed=0):
    """Return the centroids and a mapping from vector ID to (cluster, squared distance).

    `vectors` maps IDs to lists.
    """
    shuffled_ids = sorted(
        vectors, key=lambda key: sha256(f"{seed}:{key}".encode()).hexdigest()
    )
    centroids = [vectors[key] for key in shuffled_ids[:k]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        clusters = {}
        for vector in vectors.values():
            clusters.setdefault(find_nearest_centroid(vector)[0], []).append(vector)
        for cluster, members in clusters.items():
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, {
        key: find_nearest_centroid(vector) for key, vector in vectors.items()
    }
