"""Operators for preparing text and vectors to train language models.

Nothing else in the library imports this subpackage. ``jobs`` holds the named jobs of
``(spark, data_dir)``; every other module holds one operator with its own general interface.
"""
