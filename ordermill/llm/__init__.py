"""Operators that turn crawled text into training data for language models.

Each takes a DataFrame and returns one. Output columns replace input columns of the same name, and
all other columns pass through unless an operator documents otherwise. Nothing else in the library
depends on this package.
"""
