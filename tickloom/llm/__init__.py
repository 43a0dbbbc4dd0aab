"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""
