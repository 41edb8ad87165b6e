"""clickpath: clickstream analytics on Spark.

Sessionization with a data-derived inactivity timeout, channel attribution,
daily engagement and bounce metrics, a checkout funnel and time to purchase
with outliers trimmed, all as lazy DataFrame transformations built from Spark
built-ins.  See README.md for the module map.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
