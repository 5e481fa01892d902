import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import token_files, tokenizing, varbyte
from starcast.llm.token_files import read_token_files, write_token_files
from starcast.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    unpack_ids,
    generate_text,
    with_dirty_rows,
)

sizes = st.sampled_from([8, 16, 24, 32]).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)
fragments = st.sampled_from([*" \t\n\v\f\r,.'sá", "<|endoftext|>", "'re", "Word"])
letters = st.characters(max_codepoint=0x3FF) | st.characters(codec="utf-8")
short_texts = st.lists(fragments | letters, max_size=12).map("".join)


@given(st.lists(st.lists(sizes, max_size=9), min_size=1, max_size=5))
def test_varbyte_round_trips_all_byte_widths(sequences):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint32
    )
    lengths = np.array([len(sequence) for sequence in sequences])
    encoded = varbyte.encode(values, lengths)
    assert list(varbyte.decode(encoded.control, encoded.data, lengths)) == list(values)
    assert encoded.data_lengths.sum() == len(encoded.data)


def test_varbyte_layout():
    encoded = varbyte.encode(
        np.array([1, 256, 65_536, 2**24, 7], np.uint32), np.array([5])
    )
    assert bytes(encoded.control) == bytes([0b11_10_01_00, 0])
    assert bytes(encoded.data).hex(" ") == "01 00 01 00 00 01 00 00 00 01 07 00 00 00"
    with pytest.raises(ValueError, match="do not match"):
        varbyte.decode(encoded.control, encoded.data[:-1], np.array([5]))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_preserves_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(f"{name}.json"))
    encoder = BatchEncoder(tokenizer.to_str())
    assert encoder.by_word == by_word

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(short_texts, min_size=1, max_size=4))
    def assert_matches_tokenizer(texts):
        ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(doc_tokens) for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, many_partitions, tmp_path, tokenizer_path, encode
):
    texts = EDGE_CASE_TEXTS | {37 * i % 101: generate_text(i, i) for i in range(101)}
    write_token_files(
        with_dirty_rows(documents(spark, texts)),
        str(tmp_path),
        tokenizer_path,
        end_id=70_000,
    )
    rows = index_by_id(read_token_files(spark, str(tmp_path)))

    token_stream = []
    for doc_id in sorted(texts):
        ids = [*encode(texts[doc_id]), 70_000]
        row = rows.pop(doc_id)
        assert (row.start, row.n_tokens, unpack_ids(row.ids)) == (
            len(token_stream),
            len(ids),
            ids,
        )
        token_stream += ids
    assert not rows

    shards = [
        pq.read_table(file) for file in sorted((tmp_path / "shards").glob("part-*"))
    ]
    assert len(shards) > 1
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == sorted(texts)
    counts = Counter(token_stream)
    vocabulary = json.loads((tmp_path / "manifest.json").read_text())["vocabulary"]
    assert vocabulary == sorted(counts, key=lambda token: (-counts[token], token))


def test_shard_count_exceeds_shuffle_partitions_for_large_corpus(
    spark, configure, monkeypatch, tmp_path, tokenizer_path, encode
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2**14)
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(100)}
    write_token_files(documents(spark, texts), str(tmp_path), tokenizer_path, end_id=1)

    assert len(list(tmp_path.glob("shards/part-*"))) > 2
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [unpack_ids(row.ids) for row in rows] == [
        [*encode(text), 1] for text in texts.values()
    ]


def test_empty_input(spark, tmp_path, tokenizer_path):
    write_token_files(documents(spark, {}), str(tmp_path), tokenizer_path, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
