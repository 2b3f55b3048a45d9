"""Reusable DataFrame transformations that use only Spark's built-in operators."""
