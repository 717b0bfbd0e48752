"""Jobs over a folder of lake tables.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame.  The
folder holds one Parquet dataset per table name (``station_feed``,
``holiday_calendar``, ...).
"""
