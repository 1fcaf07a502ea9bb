"""Corpus preprocessing for language model training: filtering, deduplication, mixing, tokenization.

Each operator takes a DataFrame of documents and returns the same rows with result columns added.
The following rules apply unless an operator documents otherwise:

- Each input row produces one output row, so duplicates are preserved and empty input produces an
  empty result with the full schema.
- Null text is treated as an empty string, and invalid UTF-8 as the replacement character. Nulls in
  columns that the operator does not read are passed through.
- Texts are never split or truncated, so a task's memory use is proportional to its longest text.
- Other columns are passed through regardless of name, except that a result column overwrites an
  input column with the same name.
"""
