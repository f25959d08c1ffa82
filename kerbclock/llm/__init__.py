"""Prepare text corpora for language model training.

The operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, each
preserves all input rows and columns and adds its result columns, replacing any of the same name.
An empty input produces an empty result with the usual schema.
"""
