"""pointsieve: outlier detection for large tables of numeric points on Spark.

Points are cleaned, min-max scaled per dataset, over-clustered, merged into a
few natural groups, and judged against their own group with shape-aware
z-scores, DBSCAN density noise or linear-autoencoder reconstruction error.
Every step is a DataFrame operation; only bounded per-group summaries (ranges,
centres, cluster statistics) are ever small enough to be broadcast.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
