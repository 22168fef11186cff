"""Operators that prepare text corpora for training language models.

A document table has the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as empty, and an empty input produces an empty result with the usual schema.
- Every row is a document. Duplicate rows and rows with a duplicate or null ``doc_id`` each get a result row.
- Other columns are ignored regardless of name. Operators that return the input columns pass them
  through unchanged, except that a result column overwrites an input column of the same name.
"""
