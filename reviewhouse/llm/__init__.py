"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with a general DataFrame interface; ``queries`` applies
them to a data folder.  Nothing else in the library imports this subpackage.
"""
