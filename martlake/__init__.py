"""martlake: commerce analytics on Spark.

A library of DataFrame operators and the jobs built from them for an online
marketplace: ingest raw extracts, profile and clean them, join them into order
facts, compute customer, seller, product and delivery metrics, and publish the
results as bronze, silver and gold layers.

Every operator is lazy and takes DataFrames and column names; every job takes
the folder that holds the raw extracts and returns a DataFrame.  Nothing is
collected to the driver except results whose size is bounded by construction.
"""

__all__ = ["session"]
