"""Operators that turn a raw text corpus into training data.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to a folder of tables.  Nothing else in the library imports this package.
"""
