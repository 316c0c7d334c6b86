"""Operators for building language-model training corpora.

Each module holds one operator with its own interface and, at its end, a job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
