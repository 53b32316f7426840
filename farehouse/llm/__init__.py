"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators read only the columns specified
by the caller, so extra input columns never collide with internal column names.
"""
