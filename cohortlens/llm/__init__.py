"""Operators for preparing text corpora to train language models on.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out) and a function of ``(spark, base_dir)`` that applies it to a
whole table.  Nothing outside this package imports it.
"""
