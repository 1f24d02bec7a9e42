"""Operators that turn a raw text corpus into training data for a language model.

Nothing else in Tillcast depends on this subpackage. Its README describes each operator.
"""
