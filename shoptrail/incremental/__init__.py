"""Incremental updates to the event log and its derived tables as new batches arrive."""
