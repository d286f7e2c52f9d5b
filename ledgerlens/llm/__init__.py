"""Operators for preparing text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; Spark partitions and
shuffles the work, and numpy works on whole Arrow batches inside the tasks.
Nothing outside this subpackage imports it.
"""
