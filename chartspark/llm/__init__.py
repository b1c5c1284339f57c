"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library depends on this package.
"""
