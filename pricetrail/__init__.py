"""Fuel-price survey analytics on Spark.

Ingests survey deliveries (delimited files and ZIP archives), checks their quality,
types them into partitioned Parquet, derives each station's price history and latest
profile, publishes both to a warehouse, and answers reporting questions, all as
DataFrame functions.
"""

__version__ = "0.1.0"
