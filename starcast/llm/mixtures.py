"""Estimate the mixture proportions of known components for many samples at once.

`likelihoods` has one row per component and one column per distinct observation, and `counts` holds
the frequency of each observation. Each sample's columns are contiguous, and `lengths` holds the
number of columns per sample. Samples must not be empty.
"""

from collections.abc import Iterator

import numpy as np

from starcast.llm.arrays import parent_indices, runs, sums

EM_ITERATIONS = 10

# Pseudo-count added to each sample, split evenly across its components.
PRIOR_OBSERVATIONS = 0.5

# To be selected, a component must raise the log-likelihood by this much per observation, plus the
# log of the number of observations.
PENALTY_PER_OBSERVATION = 0.05

# Number of likelihood values processed per chunk in an EM iteration.
CHUNK_CELLS = 2**18


def infer_proportions(
    likelihoods: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions for the full mixture and for the subset with the best penalized fit.

    Both arrays have one column per sample. The candidate subsets are the top-k components by
    proportion, for increasing k. The search stops early for a sample once even the full mixture's
    log-likelihood could not offset the penalty for another component.
    """
    full_proportions, upper_bounds = run_em(likelihoods, lengths, counts)
    ranking = np.argsort(-full_proportions, axis=0, kind="stable")
    num_observations = sums(counts, lengths)
    penalty = np.log1p(num_observations) + PENALTY_PER_OBSERVATION * num_observations

    best_proportions = np.zeros(full_proportions.shape)
    best_scores = np.full(len(lengths), -np.inf)
    samples, columns = np.arange(len(lengths)), np.arange(len(counts))
    for k in range(1, len(full_proportions) + 1):
        top_k = ranking[:k, samples]
        subset_likelihoods = np.stack(
            [likelihoods[component.repeat(lengths), columns] for component in top_k]
        )
        proportions, scores = run_em(subset_likelihoods, lengths, counts[columns])
        scores -= k * penalty[samples]
        is_better = scores > best_scores[samples]
        best_proportions[top_k[:, is_better], samples[is_better]] = proportions[
            :, is_better
        ]
        best_scores[samples[is_better]] = scores[is_better]

        can_improve = (
            upper_bounds[samples] - (k + 1) * penalty[samples] > best_scores[samples]
        )
        if not can_improve.any():
            break
        columns = columns[can_improve.repeat(lengths)]
        samples, lengths = samples[can_improve], lengths[can_improve]
    return full_proportions, best_proportions


def run_em(
    likelihoods: np.ndarray, lengths: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximization starting from uniform proportions.

    Return the fitted proportions and the log-likelihood of each sample.
    """
    num_components = len(likelihoods)
    sample_ids = parent_indices(lengths)
    counts = np.broadcast_to(counts, sample_ids.shape).astype(np.float32)
    proportions = np.full((num_components, len(lengths)), 1 / num_components)
    chunk_size = max(CHUNK_CELLS // num_components, 1)
    chunks = [
        slice(start, start + chunk_size)
        for start in range(0, len(sample_ids), chunk_size)
    ]
    sample_runs = [runs(sample_ids[chunk]) for chunk in chunks]

    def iter_joint_probs() -> (
        Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]
    ):
        for chunk, (starts, sizes) in zip(chunks, sample_runs):
            samples = sample_ids[chunk][starts]
            column_proportions = (
                proportions[:, samples].astype(np.float32).repeat(sizes, axis=1)
            )
            yield chunk, samples, starts, column_proportions * likelihoods[:, chunk]

    for _ in range(EM_ITERATIONS if num_components > 1 else 0):
        expected_counts = np.full(
            proportions.shape, PRIOR_OBSERVATIONS / num_components
        )
        for chunk, samples, starts, joint in iter_joint_probs():
            joint *= counts[chunk] / joint.sum(axis=0)
            expected_counts[:, samples] += np.add.reduceat(joint, starts, axis=1)
        proportions = expected_counts / expected_counts.sum(axis=0)

    log_likelihoods = np.zeros(len(lengths))
    for chunk, samples, starts, joint in iter_joint_probs():
        weighted_log_probs = np.log(joint.sum(axis=0)) * counts[chunk]
        log_likelihoods[samples] += np.add.reduceat(
            weighted_log_probs, starts, dtype=float
        )
    return proportions, log_likelihoods
