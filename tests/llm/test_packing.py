import math
import random
from collections import Counter
from itertools import accumulate, groupby, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.packing import (
    assemble_sequences,
    best_subset_sum,
    chunk_documents,
    fill_sequences,
    pack,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_ids,
    generate_text,
    with_dirty_rows,
)
from tests.support import create_df


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 7), max_size=4),
    st.integers(0, 90),
)
def test_best_subset_sum_matches_brute_force(length_counts, capacity):
    sums = (
        sum(length * count for length, count in zip(length_counts, counts))
        for counts in product(
            *[range(max_count + 1) for max_count in length_counts.values()]
        )
    )
    selected = best_subset_sum(length_counts.items(), capacity)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_fill_sequences_packs_tighter_than_first_fit():
    assert list(fill_sequences([5, 4, 4, 3, 2, 2], 10)) == [[5, 3, 2], [4, 4, 2]]
    assert list(fill_sequences([5, 3, 2] * 3, 8)) == [[5, 3]] * 3 + [[2, 2, 2]]
    with pytest.raises(ValueError, match="1 to 10"):
        list(fill_sequences([11], 10))


@pytest.mark.parametrize("sizes", [(2049, 2200), (1400, 1600), (2000, 4000)])
def test_splits_long_documents_to_reduce_padding(spark, sizes):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(*sizes)) for doc_id in range(2000)]
    packed_pdf = pack(
        create_df(spark, rows, "doc_id long, start long, length long")
    ).toPandas()
    assert packed_pdf.groupby("doc_id").length.sum().tolist() == [
        row[2] for row in rows
    ]
    sequence_lengths = packed_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 4096
    assert sequence_lengths.mean() > 0.99 * 4096


def test_power_of_two_length_sequences_are_not_padded(spark):
    rows = [(i, 0, i, size, bytes(4 * size)) for i, size in enumerate([3, 4, 16])]
    packed_df = create_df(
        spark, rows, "sequence_id int, offset int, doc_id int, length int, ids binary"
    )
    assert [
        len(row.ids) // 4
        for row in sorted(assemble_sequences(packed_df, 9, 16).collect())
    ] == [16, 4, 16]


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, min(4096, 1 + int(rng.expovariate(1 / 900))))
        for doc_id in range(6000)
    ]
    chunks_df = create_df(spark, rows, "doc_id long, start long, length long")
    packed_rows, repartitioned_rows = (
        sorted(pack(df, pool_pieces=2000).collect())
        for df in (chunks_df, chunks_df.repartition(5))
    )
    assert packed_rows == repartitioned_rows
    assert len(packed_rows) < 1.03 * len(rows)
    for doc_id, chunks in groupby(packed_rows, lambda row: row.doc_id):
        starts, lengths = zip(*[(row.start, row.length) for row in chunks])
        assert [*starts, rows[doc_id][2]] == list(accumulate(lengths, initial=0))
    assert (
        sorted(row[:3] for row in pack(chunks_df, tolerated_slack=1).collect()) == rows
    )
    sequence_ids = {row.sequence_id for row in packed_rows}
    assert sequence_ids == set(range(len(sequence_ids)))
    assert (
        len(sequence_ids)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 3
    )


def test_packs_edge_case_rows_contiguously_without_token_loss(
    spark, tokenizer_path, encode
):
    texts = EDGE_CASE_TEXTS | {size: generate_text(size, size) for size in range(80)}
    sequence_length = 128
    chunks_df = chunk_documents(
        with_dirty_rows(documents(spark, texts)), tokenizer_path, 2, sequence_length
    )
    packed_df = pack(
        chunks_df.selectExpr("*", "'other' AS offset", "0 AS skip"), sequence_length
    )
    rows = packed_df.collect()

    tokens_by_doc = {}
    for row in sorted(rows):
        ids = tokens_by_doc.setdefault(row.doc_id, [])
        assert (row.start, row.length) == (len(ids), len(unpack_ids(row.ids)))
        ids += unpack_ids(row.ids)
    assert tokens_by_doc == {
        doc_id: [*encode(text), 2] for doc_id, text in texts.items()
    }

    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in assemble_sequences(packed_df, 9, sequence_length).collect()
    }
    rows.sort(key=lambda row: (row.sequence_id, row.offset))
    for sequence_id, chunks in groupby(rows, lambda row: row.sequence_id):
        ids = []
        for row in chunks:
            assert row.offset == len(ids)
            ids += unpack_ids(row.ids)
        padding = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        assert sequences.pop(sequence_id) == ids + [9] * padding
    assert not sequences


def test_empty_input(spark, tokenizer_path):
    assert (
        pack(chunk_documents(documents(spark, {}), tokenizer_path, 2)).collect() == []
    )
