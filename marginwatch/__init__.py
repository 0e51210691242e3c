"""Futures margin and volatility analytics on Spark.

The package compares the initial margin that a clearing venue charges per lot with a
margin implied by realised volatility.  Every job is a DataFrame-to-DataFrame function,
so Catalyst plans the work and the markets are data, never a driver loop.

Subpackages:

* ``functions``  - column helpers: text trimming, date and number parsing, rounding.
* ``operators``  - general table operators: as-of join, ordered deduplication, rolling
  volatility, grouped least squares, latest-wins merge.
* ``sources``    - declared schemas, table loading, notice file readers, versioned tables.
* ``plans``      - the margin jobs built from those operators.
* ``streaming``  - incremental versions of the loads.
* ``jobs``       - one function per published analysis, taking a session and a data folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
