"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and the jobs that apply it to the tables of
a lake root. Nothing else in the library imports this package, so it can be left out.
"""
