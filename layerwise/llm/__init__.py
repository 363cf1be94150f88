"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators process documents
without truncation, use memory proportional to document length, and return no rows for empty input.
Other columns are ignored or passed through. Output columns overwrite input columns of the same name.
"""
