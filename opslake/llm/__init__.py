"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Other columns never affect a result, regardless of
their names. Each operator documents how it handles nulls, ties and duplicate rows; all process
texts without truncation and return no rows for empty input. :mod:`opslake.llm.queries` applies them
to a folder of tables. Nothing outside this package depends on it.
"""
