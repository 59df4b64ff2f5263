"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; each takes and returns DataFrames and can be used on
its own.  ``queries`` applies them to the stored tables ``documents``,
``pages``, ``embeddings``, ``benchmark``, ``labels`` and ``conversations``.
"""
