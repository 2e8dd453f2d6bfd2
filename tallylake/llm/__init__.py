"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url`` and ``html``.
Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Ids are unique. Rows with a null id cannot be referenced and are dropped.
- Identical texts with different ids are separate documents.
- Columns that the operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
