"""Convert texts to token ids using a tokenizer file from the `tokenizers` library."""

import os
import string
from array import array
from collections.abc import Callable
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starcast.llm.arrays import (
    Batches,
    binary_array,
    limit_batch_bytes,
    flatten_bytes,
    chunk_slices,
    list_array,
    lengths_to_offsets,
    sums,
    flatten_lists,
)
from starcast.llm.corpus import select_texts
from starcast.llm.words import build_lexicon

# Element type of the binary `ids` column, which can be read with `numpy.frombuffer`.
ID_TYPE = np.dtype("<u4")

BATCH_BYTES = 8 * 2**20
PYTHON_BYTES = 2**13

LATIN = range(0x250)
STOPS = ",."

# Size limits for each worker's word cache.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_BYTES = 16 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each text without truncation, append `end_id` and return `(doc_id, ids)`.

    No other special tokens are added, so a null or empty text yields only `end_id`. The tokenizer
    file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_batches(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = BatchEncoder(broadcast.value["definition"])
        for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
            ids, lengths = broadcast.value["encoder"].encode(batch["text"])
            ids_with_end = np.insert(
                ids.astype(ID_TYPE, copy=False), np.cumsum(lengths), end_id
            )
            columns = {
                "doc_id": batch["doc_id"],
                "ids": binary_array(ids_with_end, lengths + 1),
            }
            yield pa.record_batch(columns)

    return select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids binary")


def flatten_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of an `ids` column and the token count per row."""
    data, lengths = flatten_bytes(column)
    return data.view(ID_TYPE), lengths // ID_TYPE.itemsize


class BatchEncoder:
    """Batch text encoder that produces the same ids as the underlying tokenizer.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Ids
    are then cached per word and the tokenizer only runs on cache misses, which are a small fraction
    of typical text. Any other tokenizer runs on the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.by_word = self._works_by_word()
        self._letters = self._letter_forms() if self.by_word else {}
        self._is_plain = frozenset(map(chr, self._letters)).issuperset
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text."""
        if not self.by_word:
            return flatten_lists(_encode_strings(self._ids_of_text, texts))

        vocab, word_indices, word_counts = build_lexicon(
            _space_before_punctuation(texts)
        )
        ids, tokens_per_word = flatten_lists(
            self._ids_of_spellings(vocab).take(word_indices)
        )
        return ids, sums(tokens_per_word, word_counts)

    def _ids_of_spellings(self, vocab: pa.Array) -> pa.Array:
        # Build the hash table on the batch vocabulary, which is much smaller than the cache.
        vocab_indices = pc.index_in(self._words, vocab).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocab), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        words = pa.concat_arrays([self._words, vocab.take(misses)])
        ids = pa.concat_arrays(
            [self._ids, _encode_strings(self._ids_of_word, words[len(self._words) :])]
        )
        if len(words) <= REMEMBERED_WORDS and words.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = words, ids
        return ids.take(cache_indices)

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode a word, calling the model directly (4x faster) if it has only plain letters."""
        if self._is_plain(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._letters))
            ]
        return self._ids_of_text(word)

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [p for p, _ in splitter.pre_tokenize_str(text)]
        )

    def _works_by_word(self) -> bool:
        """Check that whitespace is only a delimiter and `,` or `.` after a letter starts a piece."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            text.isalpha() or set(text) & set(string.whitespace + STOPS)
            for text in added_tokens
        ):
            return False
        samples = ["ab", "7", ".", "é"]
        boundary_cases = [
            *product(samples, string.whitespace, samples),
            *product(["ab"], [""], STOPS),
        ]
        return all(
            self._pieces(left + separator + right)
            == self._pieces(left) + self._pieces(right)
            for left, separator, right in boundary_cases
        )

    def _letter_forms(self) -> dict[int, str]:
        """Map the code point of each Latin letter that never splits a word to its normalized form."""
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, LATIN)):
            normalized = "".join(self._pieces(letter))
            if normalized and self._pieces(f"a{letter}{letter}a") == [
                f"a{normalized}{normalized}a"
            ]:
                translation_table[ord(letter)] = normalized
        return translation_table


def _encode_strings(
    encode_fn: Callable[[str], list[int]], strings: pa.Array
) -> pa.Array:
    """Encode each string, working in small chunks to limit the memory held in Python objects."""
    ids, offsets = array("I"), array("q", [0])
    for chunk in chunk_slices(pc.binary_length(strings).to_numpy() + 1, PYTHON_BYTES):
        for text in strings[chunk].to_numpy(zero_copy_only=False):
            ids.fromlist(encode_fn(text))
            offsets.append(len(ids))
    return list_array(np.asarray(ids), np.diff(offsets))


def _space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following comma or period, so "word," hits the cache."""
    data, lengths = flatten_bytes(texts)
    before_punct = np.flatnonzero(
        (data[1:] == ord(STOPS[0])) | (data[1:] == ord(STOPS[1]))
    )
    positions = (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )
    num_inserted = np.diff(np.searchsorted(positions, lengths_to_offsets(lengths)))
    return binary_array(
        np.insert(data, positions, ord(" ")), lengths + num_inserted
    ).view(pa.string())
