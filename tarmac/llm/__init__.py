"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames and the job that
applies it to the tables of a corpus folder (``documents``, ``benchmark``,
``labels``, ``conversations``). The rest of the library does not depend on
this package.
"""
