"""Structured Streaming versions of the batch jobs.

Changes can arrive days late and must still be processed, so no watermarks are used. Small state,
such as per-cafe metrics, is kept in streaming aggregations. State that grows with the data is
kept in store tables, where it uses no executor memory and skewed keys can be split as in batch jobs.
"""
