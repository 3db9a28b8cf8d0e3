"""Operators that prepare a text corpus for training a language model.

A *document* is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and input text is never truncated.
- Every row is a separate document, even if its id is null or it duplicates another row.
- Other columns are ignored regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
