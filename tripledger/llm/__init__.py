"""Operators that prepare large text collections for language-model training.

Every operator is a function over DataFrames; ``jobs`` holds one function per
ready-made query over a folder of tables. Nothing outside this package imports it.
"""
