"""Operators for preparing language-model training text.

Each module holds one operator over plain DataFrames. ``jobs`` has one entry
point per operator with its production parameters. Nothing else in the library
imports this subpackage.
"""
