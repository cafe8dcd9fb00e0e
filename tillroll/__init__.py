"""tillroll: retail order analytics on Spark.

Raw order lines (landed rows or delivered CSV export files) are cleaned into a
fact table with customer, product and geography dimensions; report views,
dashboard datasets, slicers and data-quality checks are computed from them.
Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst plans it and the same code runs on one machine or a
cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
