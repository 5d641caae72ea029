"""Text preprocessing for LLM training: scanning, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with `doc_id bigint` and `text string`. They select only
the columns they need, so extra input columns never collide with their output columns.
"""
