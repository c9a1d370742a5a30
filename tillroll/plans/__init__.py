"""The analyses: each takes a DataFrame of invoice lines and returns a DataFrame.

Modules group them by subject: customers, cohorts, trends, markets,
products, quality checks and approximate statistics.
"""
