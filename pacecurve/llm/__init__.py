"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a thin job
over the stored tables ``documents``, ``pages``, ``labels``, ``benchmark`` and
``embeddings``.  Nothing outside this package imports it.
"""
