"""Operators that turn a crawled text corpus into training data for language models.

Each module holds one operator with a general interface (DataFrames and column
names in, a DataFrame out) and a job that applies it to a folder of tables.
Operators read only the columns named in their arguments; other columns are left
out of the result, so extra columns can never clash with the ones they add.
"""
