"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator with its own general interface; ``jobs``
applies the operators to whole tables.
"""
