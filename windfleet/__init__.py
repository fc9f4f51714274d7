"""windfleet: wind-turbine telemetry, feature store, model and maintenance decisions on Spark.

Every job is a function from DataFrames (or table locations) to DataFrames, so that
Catalyst plans each one whole: scans are pruned and filtered at the Parquet reader,
aggregations combine map-side before their shuffle, and nothing passes through the
driver except fixed-size metadata (model trees, class counts, a handful of ids).
"""

__version__ = "0.1.0"
