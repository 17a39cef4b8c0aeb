"""Operators that prepare text corpora for training language models.

They filter, de-duplicate, mix, tokenize and pack documents on Spark. Nothing
else in the library imports this package.
"""
