"""Prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer `doc_id` and a `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Rows are processed independently: null ids, duplicate ids and duplicate rows each get their own result.
- Other columns are passed through; an input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.

`keyward.llm.jobs` applies the operators to a directory of tables.
"""
