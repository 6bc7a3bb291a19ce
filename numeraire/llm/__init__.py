"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes are replaced
  with U+FFFD.
- Other columns are ignored, regardless of name. The ``drop_*`` operators pass them through unchanged.
- Each input row produces one output row, even if it is a duplicate or has a null id. Empty input gives empty output.
"""
