"""Detect and collapse periodic runs (consecutively repeated word sequences) in documents.

These runs come from looping text generators, broken scrapers and padded spam. Each lies within one
document, so a single scan finds them without shuffling any text. The search is implemented in
`starcast.llm.maximal_pairs`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starcast.llm.arrays import (
    Batches,
    limit_batch_bytes,
    span_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    sums,
)
from starcast.llm.corpus import select_texts
from starcast.llm.maximal_pairs import find_periodic_runs
from starcast.llm.words import split_words

MIN_RUN_WORDS = 12

BATCH_BYTES = 2**20

COLLAPSED_SCHEMA = (
    "doc_id long, n_words long, n_dropped long, "
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse periodic runs and return `(doc_id, n_words, n_dropped, runs, collapsed)` rows.

    The full text is split on ASCII whitespace into words, which are indexed from 0 and compared
    exactly. A run is a maximal span of at least `min_words` words that contains its smallest
    `period` at least twice. Runs may overlap or nest; all are listed, ordered by `start` and then
    `period`. `collapsed` drops every word after the first period of each run and joins the
    remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Rows with a null `doc_id` are
    dropped, duplicate IDs count once, other columns are ignored, and empty input gives an empty
    result.
    """
    if min_words < 2:
        raise ValueError(f"A run has at least two words, not {min_words}.")
    return select_texts(docs).mapInArrow(
        partial(_collapse_batches, min_words), COLLAPSED_SCHEMA
    )


def _collapse_batches(min_words: int, batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
        words, lengths = split_words(batch["text"])
        doc_index = parent_indices(lengths)
        # Prefix word IDs with the document index so that one search can cover the whole batch
        # without matching across documents.
        symbols = doc_index << 32 | words.dictionary_encode().indices.to_numpy()
        start, length, period = find_periodic_runs(symbols, min_words).T.copy()

        keep_mask = ~span_mask(start + period, start + length, len(words))
        n_kept = sums(keep_mask, lengths)
        start_in_doc = start - lengths_to_offsets(lengths)[doc_index[start]]
        runs = pa.record_batch(
            {"start": start_in_doc, "length": length, "period": period}
        )
        n_runs = np.bincount(doc_index[start], minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": lengths,
                "n_dropped": lengths - n_kept,
                "runs": list_array(runs.to_struct_array(), n_runs),
                "collapsed": pc.binary_join(
                    list_array(words.filter(keep_mask), n_kept), " "
                ),
            }
        )
