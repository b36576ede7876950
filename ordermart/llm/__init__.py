"""Corpus preparation for language-model training data.

Each module holds one operator as functions over DataFrames: sequence packing,
secret scans, quality and toxicity classifiers, sharding, and the removal of
duplicates, boilerplate, outliers and benchmark leaks. ``jobs`` applies each
operator to the tables of a corpus folder.

Python functions that run inside tasks import this package by name, so a
cluster needs it on the executors (``--py-files`` or an installed wheel).
"""
