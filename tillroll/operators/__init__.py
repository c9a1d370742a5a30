"""Relational building blocks the analyses share.

Each one is written so that no step gathers a whole table, a whole group or
an unbounded result into one task or the driver.
"""

__all__ = [
]
