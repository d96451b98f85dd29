"""Operators that turn raw documents, pages and conversations into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated on read.
- An empty input table produces an empty result with the usual schema.
- Operators that add columns return one row per input row, including duplicates. They overwrite
  input columns with the same names and pass all others through.
- All other operators read only the columns they specify.
- Results are deterministic and independent of input partitioning.
"""
