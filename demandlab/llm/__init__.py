"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``jobs`` applies each of them to
a folder of tables. Operators read only the columns they name, so further
columns, whatever they are called, do no harm.
"""
