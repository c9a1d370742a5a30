"""Operators that prepare text, web pages and embeddings as training data for language models.

Nothing else in the library imports this package. Python code in its operators
runs in Spark's Python workers, so the library must be installed on every executor.
"""
