"""Split batches of texts into words, inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import sums

LETTER_CLASS = r"\pL\pM"


class Lexicon(NamedTuple):
    """A batch of texts as numbers of words, so that work on a spelling is done only once."""

    spellings: pa.Array
    words: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All stretches between ASCII white space, and their number in each text."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(pa.array(filled)), sums(
        filled, pieces.value_lengths().to_numpy()
    )


def build_lexicon(texts: pa.Array) -> Lexicon:
    """The distinct words of the texts, and the place of every word among them."""
    words, lengths = split_words(texts)
    coded = words.dictionary_encode()
    return Lexicon(coded.dictionary, coded.indices.to_numpy(), lengths)


def normalize_to_letters(spellings: pa.Array) -> pa.Array:
    """The words in lower case, without digits, punctuation and symbols."""
    return pc.replace_substring_regex(
        pc.utf8_lower(spellings), f"[^{LETTER_CLASS}]+", ""
    )
