"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Unless documented otherwise, it preserves all input rows and
columns and adds its results as new columns, overwriting any with the same name. Texts are never
truncated, so a task needs enough memory for several copies of the longest one.

Nothing else in the library depends on this package.
"""
