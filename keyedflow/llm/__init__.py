"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  Only the columns an operator
names are read, so further columns of the input, whatever their names, never
get in its way.
"""
