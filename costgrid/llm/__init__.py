"""Operators that turn a document corpus into language-model training data.

Each module holds one operator; ``queries`` applies them to the tables of a
folder. Nothing else in the library imports this package.
"""
