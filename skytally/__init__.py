"""skytally: flight-record analytics on Spark.

Cleans on-time flight exports and joins them to airports, expands flights into
minute-by-minute great-circle trajectories, answers airspace questions by time
and region, reports delay statistics for any grouping and trains delay
classifiers. Every operator takes and returns Spark DataFrames or Columns.
"""

__all__ = ["schema"]
