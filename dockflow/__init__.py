"""dockflow: bike-share stock snapshots turned into rental and return flows on Spark.

The library reads a raw message feed of station stock levels, decodes it, sets
aside records it cannot use, converts levels into flows (rentals when the stock
falls, returns when it rises), writes time-partitioned Parquet tables and keeps
hourly occupancy statistics that feed simple stock forecasts.  Everything is
expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["session"]
