"""Panel analytics on Spark.

Turns raw wage, food-price and country-indicator reports into annual tables,
then answers questions about growth and purchasing power. Every job is a
DataFrame plan made of built-in Spark expressions, so Catalyst prunes columns,
pushes filters into the Parquet scans and picks join strategies by size.

Layout:

- ``functions``  scalar and aggregate expressions (exact means, half-even rounding)
- ``sources``    typed readers for the input tables and writers for stored tables
- ``operators``  domain-neutral panel operators (period change, ranks, quantiles,
                 data-quality checks)
- ``plans``      the analyses and jobs built from those operators
- ``streaming``  Structured Streaming versions of the annual tables
"""

__version__ = "0.1.0"
