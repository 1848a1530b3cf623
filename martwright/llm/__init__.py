"""Operators that turn web pages and documents into training data for language models.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- null ids sort last, and duplicate rows are treated as separate documents;
- empty input produces empty output;
- extra columns are ignored regardless of name, and the `drop_*` filters pass them through.
"""
