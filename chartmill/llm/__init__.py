"""Operators that turn raw documents, web pages and conversations into training data.

Nothing else in the library depends on this package. See `README.md` in this directory for details.
"""
