"""daycast: Spark jobs for keyed daily station reports.

The library reads daily weather-station reports from keyed message topics and
an archive, builds calendar and day-offset feature rows in batch and in
Structured Streaming, trains and applies a rain decision tree with Spark ML,
and keeps a keyed prediction table that later writes overwrite by key.

Every public function takes DataFrames or paths as arguments and returns a
DataFrame (or a streaming query); nothing collects a table to the driver.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
