"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; the functions
``(spark, data_dir)`` in :mod:`cityblotter.llm.queries` apply them to the stored
tables.  Nothing outside this package imports it.
"""
