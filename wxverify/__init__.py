"""Forecast verification on Spark.

Keeps the history of issued weather forecasts, reduces irregular station
readings to hourly observed truth, normalises a vendor's daily export, and
measures forecast error per zone, source and lead time.  Every transform is a
DataFrame -> DataFrame function; jobs in ``wxverify.plans`` read tables from a
root folder and write partitioned Parquet outputs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
