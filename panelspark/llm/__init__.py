"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- Rows with a null ``doc_id`` are dropped.
- Extra columns, regardless of name or nulls, do not affect the result. Filters pass them through unchanged.
- Duplicate rows all get the same result.
- An empty corpus produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
