"""Prepare text and embeddings for training language models.

The operators take DataFrames with fixed column names: ``doc_id`` and ``text`` for documents,
``vec_id`` and ``embedding`` for vectors. They read no other columns unless documented, so extra
columns may have any name. Nothing else in the library depends on this package.
"""
