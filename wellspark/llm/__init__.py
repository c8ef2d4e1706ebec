"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Documents are identified by the composite key of id and text, so ids may be duplicated or null.
  Where order matters, null ids sort last.
- Duplicate rows (same id and text) each get the same result.
- Other columns never affect a result. Added columns overwrite existing columns of the same name.
- Empty input returns an empty result with the usual schema.

``queries`` applies each operator to the tables of a source.
"""
