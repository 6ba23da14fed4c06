"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame out)
and, below it, the query that applies the operator to a folder of tables. Nothing else
in the library depends on this sub-package.
"""
