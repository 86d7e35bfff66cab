"""Prepare text corpora for language model training.

A documents DataFrame has at least the columns ``doc_id`` and ``text``. Every operator reads the
full text and treats null text as an empty string. Extra columns are ignored or passed through; an
input column with the same name as an output column is overwritten. Empty input produces an empty
result.
"""
