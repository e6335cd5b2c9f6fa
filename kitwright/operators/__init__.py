"""Transformations from DataFrames to DataFrames.

None opens an input or stores an output. Those that reuse or iterate over a result write it to the shared
checkpoint folder, and so start jobs as soon as they are called.
"""
