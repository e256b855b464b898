"""Operators and jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface and, at its end, the
job that applies it to the ``documents`` table of a data folder.
"""
