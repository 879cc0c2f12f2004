"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
each operator preserves all input rows and columns and appends its output columns. An input column
with the same name as an output column is overwritten; other columns pass through unchanged. Empty
input produces an empty result.
"""
