"""Relational building blocks of the ranking jobs: filters, lookups,
aggregates, rankings and merges. Each takes and returns DataFrames."""
