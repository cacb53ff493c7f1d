"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are never truncated.
- Operators that add columns preserve every input row, including duplicates. Input columns with
  the same name as an output column are overwritten, and all others pass through.
"""
