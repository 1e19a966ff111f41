"""Jobs that turn a text corpus into training data for language models.

Each module implements one DataFrame-to-DataFrame operator, and `queries` applies them to a data
directory. Documents are rows with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each row is a separate document, so duplicate rows and rows with a null ID get their own results;
- other columns are ignored regardless of their names, and steps that filter or rewrite
  documents pass them through unchanged;
- empty input produces empty output.
"""
