"""Text preprocessing for LLM training: filtering, deduplication, search, formatting, tokenization and sharding.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Operators
that evaluate each text independently are column functions. Nothing else in the library depends on this package.
"""
