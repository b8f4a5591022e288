"""Operators that turn a raw text corpus into training data: filtering, deduplication and tokenization.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each input row produces one output row, unless the function documents that it drops rows.
- A document is identified by its ID and text together. IDs may be null or duplicated.
- Other columns are ignored or passed through unchanged, regardless of their names.
- An empty input produces an empty result with the usual schema.
"""
