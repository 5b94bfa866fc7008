"""Operators that prepare a text corpus for training language models.

They take a table of documents with an integer ``doc_id`` and a ``text`` column. A **word** is a run
of characters other than ASCII whitespace. Nothing else in the library depends on this subpackage.
"""
