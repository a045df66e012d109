"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and any further columns) or an ``embeddings`` table; ``queries`` applies them to
the tables of a data folder.
"""
