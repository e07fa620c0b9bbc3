"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and every text is processed in full.
- Operators that add columns preserve all input rows, including duplicates, and all input columns.
  An input column with the same name as an added column is replaced.
- An empty input produces an empty result with the usual schema.
- Operators that pass text to Python set the session's Arrow batch size to 8 MB if it is unset.
"""
