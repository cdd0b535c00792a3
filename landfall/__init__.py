"""Landfall: a Spark warehouse of border arrivals.

Raw admission records are cleaned into a day-partitioned Parquet lake, loaded into a star schema
with five dimensions and one fact table, validated, and used for reporting.
"""

__version__ = "0.1.0"
