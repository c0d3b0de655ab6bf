"""Operators that turn a corpus of documents into training data for language models.

A documents table has an integer `doc_id` and a `text` column. A word is a run of characters other
than ASCII whitespace. Each operator's docstring describes how it handles nulls, ties and duplicate
rows. The following applies to all operators:

- Texts are never truncated, whatever their length. A single text must fit in a task's memory.
- An empty input produces an empty result with the usual schema.
- Extra columns may have any names. Operators that add columns overwrite those of the same name,
  operators that filter rows pass them through unchanged, and all others ignore them.
- Intermediate results are written as Parquet under `spark.checkpoint.dir`, and every random choice
  is materialized or derived from a hash of the data, so losing an executor only retries its tasks.
"""
