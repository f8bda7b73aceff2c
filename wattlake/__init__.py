"""wattlake: building and equipment telemetry analytics on Apache Spark.

The package turns raw broker logs of sensor readings, device events and asset
descriptions into a medallion lakehouse (bronze, silver, gold), loads a star
schema from it, models the site -> building -> asset hierarchy, checks data
quality over whole tables and answers operational reports.  Every step is a
DataFrame -> DataFrame function, so the same code runs as a batch job or inside
a Structured Streaming query.
"""

__version__ = "0.1.0"
