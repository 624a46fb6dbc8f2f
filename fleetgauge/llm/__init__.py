"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames; ``queries`` applies them to stored tables. Nothing
else in the library depends on this package.
"""
