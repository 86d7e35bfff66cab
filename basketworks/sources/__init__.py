"""Readers and writers for workbooks, CSV feeds, published tables and scratch storage."""
