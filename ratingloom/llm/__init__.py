"""Operators that prepare a text corpus for training language models.

Operators read only the columns they need, so extra input columns cannot cause name collisions.
"""
