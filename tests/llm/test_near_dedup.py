import random
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import bagminhash, near_dedup, prefix_filter
from starcast.llm.bagminhash import build_shingle_bags, compute_signatures
from starcast.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_dirty_rows,
)


def get_duplicate_classes(docs_df, *similarity_args):
    rows = index_by_id(find_near_duplicates(docs_df, *similarity_args))
    classes = {doc_id: row.class_id for doc_id, row in rows.items()}
    class_sizes = dict(zip(*np.unique(list(classes.values()), return_counts=True)))
    for doc_id, row in rows.items():
        assert (row.class_size, row.kept) == (
            class_sizes[row.class_id],
            doc_id == row.class_id,
        )
    return classes


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a " * 3, "a " * 7),
        ("a " * 700 + "b", "a " * 1000 + "b c"),
        ("a b b c c c", "a a a b b c d"),
        (generate_text(1, 3000), generate_text(2, 2000)),
    ],
    ids=["one word", "heavy word", "small bags", "large bags"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    num_slots = 20_000
    bags = [brute_force.shingle_counts(text, 1) for text in (left, right)]
    jaccard = brute_force.weighted_jaccard(*bags)
    left_signature, right_signature = compute_signatures(
        build_shingle_bags(pa.array([left, right]), 1), num_slots
    )
    std_error = (jaccard * (1 - jaccard) / num_slots) ** 0.5
    assert (left_signature == right_signature).mean() == pytest.approx(
        jaccard, abs=4 * std_error
    )


def test_signatures_are_independent_of_batching():
    texts = [
        generate_text(seed, num_words) for seed, num_words in enumerate([0, 1, 7, 900])
    ]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 64) == signature
        ).all()


@pytest.mark.parametrize("slots", [6, 1], ids=["usual buckets", "crowded buckets"])
def test_duplicate_classes_match_brute_force(spark, monkeypatch, slots):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 10 * near_dedup.DOCUMENT_BULK)
    monkeypatch.setattr(bagminhash, "STRIP", 50)
    original = generate_text("original", 200)
    passage = generate_text("passage", 80)
    long_text = generate_text("chain", 700)
    texts = [replace_random_words(original, seed, 1 + seed % 7) for seed in range(60)]
    texts += [f"{passage} {generate_text(seed, 6 + seed % 25)}" for seed in range(60)]
    texts += [
        " ".join(long_text.split()[start : start + 100]) for start in range(0, 600, 10)
    ]
    texts += ["one two three four five " * repeats for repeats in (10, 11, 30, 31)]
    # One pair exactly at the threshold (8 of 10 shingles shared), and one just below it.
    texts += [
        generate_text(seed, num_words)
        for seed, num_words in [("a", 12), ("a", 14), ("b", 11), ("b", 13)]
    ]
    texts = dict(enumerate([*texts, original.upper()]))

    actual = get_duplicate_classes(
        documents(spark, texts), SimilarityConfig(slots_per_band=slots)
    )
    assert actual == brute_force.near_duplicate_clusters(texts)


def test_large_buckets_require_few_comparisons_per_document(spark, monkeypatch):
    input_counts = []

    def count_input_rows(link_fn, members_df, *args):
        input_counts.append(members_df.count())
        return link_fn(members_df, *args)

    for name in ("_links_to_hubs", "_links_in_tiles"):
        monkeypatch.setattr(
            near_dedup, name, partial(count_input_rows, getattr(near_dedup, name))
        )
    original = generate_text("original", 150)
    passage = generate_text("passage", 100)
    near_duplicates = {
        seed: replace_random_words(original, seed, 1) for seed in range(1500)
    }
    shared_prefix_texts = {
        seed: f"{passage} {generate_text(seed, 16)}" for seed in range(1500, 3000)
    }
    actual = get_duplicate_classes(
        documents(spark, near_duplicates | shared_prefix_texts)
    )
    assert actual == dict.fromkeys(near_duplicates, 0) | {
        doc_id: doc_id for doc_id in shared_prefix_texts
    }
    hub_input_count, tile_input_count = input_counts
    assert hub_input_count < 5 * len(actual)
    assert tile_input_count < 100


def make_templated_texts(count, values):
    """Yield `(text, slot_values)` for 200-word texts that differ only in eight template slots.

    `values` is the number of possible values per slot.
    """
    rng = random.Random(0)
    words = [f"word{position}" for position in range(200)]
    all_slot_values = [[rng.randrange(values) for _ in range(8)] for _ in range(count)]
    for slot_values in all_slot_values:
        words[10:170:20] = [f"value{value}" for value in slot_values]
        yield " ".join(words), slot_values


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefix_filter_has_no_false_negatives(monkeypatch, threshold):
    rng = random.Random(0)
    similarity = SimilarityConfig(threshold)
    fragments = [generate_text(seed, rng.choice([1, 2, 5, 30])) for seed in range(30)]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 3))) for _ in range(600)]
    bags = [
        build_shingle_bags(pa.array(half), 2) for half in (texts[:300], texts[300:])
    ]
    left, right = ((bag.occurrences(), bag.totals) for bag in bags)
    expected = similarity.reached(
        bagminhash.overlaps(left, right), left[1][:, None] + right[1]
    )

    monkeypatch.delattr(prefix_filter, "overlaps")
    all_pairs_mask = np.ones(expected.shape, bool)
    actual = prefix_filter.close_pairs(
        left, right, all_pairs_mask, threshold, similarity.reached
    )
    assert expected.any()
    assert np.array_equal(actual, expected.nonzero())


def test_templated_texts_verify_few_pairs_and_each_at_most_once(
    spark, monkeypatch, tmp_path
):
    def link_tile_spy(
        left_docs, right_docs, similarity, original_link_tile=near_dedup._link_tile
    ):
        def verify_spy(occurrences, a, b):
            ids = np.concatenate([left_docs["doc_id"], right_docs["doc_id"]])
            np.save(tmp_path / uuid4().hex, np.sort([ids[a], ids[b]], axis=0).T)
            return original_verify(occurrences, a, b)

        filter_globals = original_link_tile.__globals__["close_pairs"].__globals__
        filter_globals["_verify"], filter_globals["overlaps"] = verify_spy, None
        return original_link_tile(left_docs, right_docs, similarity)

    original_verify = prefix_filter._verify
    monkeypatch.setattr(near_dedup, "_link_tile", link_tile_spy)
    texts, slot_values = zip(*make_templated_texts(2000, values=20))
    actual = get_duplicate_classes(documents(spark, dict(enumerate(texts))))

    # Two of these texts are near duplicates if at least half of their slots match.
    adjacency = (np.array(slot_values)[:, None] == slot_values).sum(axis=2) >= 4
    classes = np.arange(len(texts))
    previous_classes = None
    while not np.array_equal(classes, previous_classes):
        classes, previous_classes = (
            np.where(adjacency, classes, len(texts)).min(axis=1),
            classes,
        )
    assert actual == dict(enumerate(classes))
    verified_pairs = np.concatenate([np.load(file) for file in tmp_path.iterdir()])
    assert (
        len(np.unique(verified_pairs, axis=0))
        == len(verified_pairs)
        < adjacency.size / 2 / 10
    )


def test_multi_round_comparison_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FIRST_PARTNERS", 10)
    texts = {
        doc_id: text
        for doc_id, (text, _) in enumerate(make_templated_texts(150, values=8))
    }
    assert get_duplicate_classes(
        documents(spark, texts)
    ) == brute_force.near_duplicate_clusters(texts)


def test_handles_edge_case_rows(spark):
    actual = get_duplicate_classes(with_dirty_rows(documents(spark, EDGE_CASE_TEXTS)))
    assert actual == brute_force.near_duplicate_clusters(EDGE_CASE_TEXTS)
    assert actual[2**63 - 1] == 2**40


def test_handles_empty_input(spark):
    assert get_duplicate_classes(documents(spark, {})) == {}
