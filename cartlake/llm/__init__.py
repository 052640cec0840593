"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Other columns may have any names. Unless documented otherwise, null text is treated as empty, IDs
may be null or duplicated, each input row produces one output row, and empty input produces empty
output.

Nothing else in the library depends on this package.
"""
