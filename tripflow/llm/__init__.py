"""Text corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text`` columns and share these rules:

- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
- Documents are never truncated. Task memory scales with the longest document, not the corpus size.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles null IDs and labels, ties and duplicate rows.
"""
