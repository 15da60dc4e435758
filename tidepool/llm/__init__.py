"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own DataFrame interface; ``queries`` applies them to
a folder of tables.  Nothing else in the library imports this package.
"""
