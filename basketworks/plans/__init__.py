"""Batch jobs: operators wired to storage, with validation and reporting."""
