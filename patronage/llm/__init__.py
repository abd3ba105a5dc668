"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string, and
  invalid UTF-8 bytes are decoded as U+FFFD. Texts are never truncated.
- Text offsets are zero-based and measured in code points. Spans are end-exclusive.
- Operators that add columns overwrite existing columns of the same name and preserve all others. Operators that return
  a new table ignore unused input columns.
"""
