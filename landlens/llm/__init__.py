"""Operators that prepare a text corpus for training language models.

Each module holds one operator that takes and returns DataFrames, and the job
that runs it over a tables folder.  Nothing else in the library imports this
subpackage.
"""
