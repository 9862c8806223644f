"""Operators that turn raw documents and web pages into training data for language models.

The rest of the library does not depend on this package. ``jobs`` applies each operator to a folder of tables.
"""
