"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and the job that applies
it to a folder of tables (``documents``, ``labels``, ``pages``, ``embeddings``,
``benchmark``).  Nothing outside this package imports it.
"""
