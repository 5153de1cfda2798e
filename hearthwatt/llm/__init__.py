"""Operators that turn web pages, chat logs and documents into training data for language models.

Nothing else in the library imports this package. See the package's README.md for details.
"""
