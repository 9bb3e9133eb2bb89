"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; `runs` applies each of them to the
tables of a folder. Nothing outside this package imports it.
"""
