"""Text corpus preprocessing for language model training.

A documents table has the columns `doc_id` and `text`. All document operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Operators that annotate documents return each input row once and preserve its other columns.
  An input column with the same name as an output column is overwritten.
- Rows with the same id and text are one document: they get the same annotations, and deduplication
  keeps one of them. Rows that only share an id, or have a null id, are separate documents.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
