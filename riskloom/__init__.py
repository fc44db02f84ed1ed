"""riskloom: booking implementation-risk analytics on Apache Spark.

Every operator is a function from DataFrame to DataFrame (or a small job that
writes tables), with dates and thresholds as parameters. ``riskloom.jobs``
holds one entry point per query that reads the raw tables from a folder.
"""

__all__ = ["jobs"]
