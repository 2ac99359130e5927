"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Most operators scan it more than once, so
it must be deterministic, e.g. read from a stored table. Nothing else in Farebox depends on this package.
"""
