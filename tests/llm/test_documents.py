"""Tests for fetching the full rows that match a set of selected keys."""

from __future__ import annotations

import pytest

from basketworks.llm.documents import fetch_rows_by_key, row_key
from basketworks.llm.queries import read_documents
from basketworks.sources.scratch import materialize


@pytest.mark.parametrize("stored", [False, True])
def test_rows_and_keys_are_each_shuffled_once(spark, sample_dir, capsys, stored):
    docs = read_documents(spark, sample_dir)
    keys_df = docs.select(row_key())
    fetch_rows_by_key(
        docs, row_key(), materialize(keys_df) if stored else keys_df
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
