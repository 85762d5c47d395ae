"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, with
its own parameters. `queries` applies them to a folder of tables.
"""
