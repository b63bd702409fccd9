"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: a general function over DataFrames, and a thin
``*_report`` function that applies it to a whole table and returns its result
in flat columns.
"""
