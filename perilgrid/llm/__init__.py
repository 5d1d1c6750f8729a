"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Document operators read the ``doc_id`` and ``text``
columns and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` is not a unique key. It may be null or duplicated; each input row gets its own result row.
- Other columns are ignored regardless of name. The ``drop_*`` filters pass them through unchanged.
- Empty input produces an empty result.
"""
