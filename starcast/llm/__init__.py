"""Prepare a text corpus for training language models: filter, deduplicate, score and pack it.

The text operators take a DataFrame with an integer `doc_id` and a string `text`. They all handle
edge cases as defined in `starcast.llm.corpus`. Nothing outside this package depends on it.
"""
