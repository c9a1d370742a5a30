"""tillroll: retail invoice-line analytics on Apache Spark.

Every analysis is a function from a DataFrame of invoice lines to a DataFrame,
so Catalyst sees one declarative plan per result. Jobs that read tables from a
folder, write results or run streams live in :mod:`tillroll.jobs`.
"""

__version__ = "0.1.0"
