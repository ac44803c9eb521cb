"""Retail analytics on Spark DataFrames.

The package turns raw retail tables into cleaned sales tables, sales reports,
RFM customer scores and segments, monthly KPIs, cohort retention matrices,
incremental (streaming) versions of those jobs and a few predictive models.

Layout:

- ``functions``: column expressions (parsing, labels, rounding, date parts).
- ``operators``: reusable DataFrame operators (exact global ntile, exact
  percentiles, top-k per group, pivots, table mutations).
- ``sources``: declared schemas, readers and table publishing.
- ``plans``: the analyses, pure functions from DataFrames to a lazy DataFrame.
- ``streaming``: incremental jobs over files that keep arriving.
- ``jobs``: runners that read a folder of tables and call a plan.
"""

__version__ = "0.1.0"
