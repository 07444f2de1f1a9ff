"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; the functions that take
``(spark, folder)`` apply one of them to the stored tables of that folder.
Nothing else in the library imports this package.
"""
