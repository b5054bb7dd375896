"""Road-crash and daily-weather analytics on Apache Spark.

The package cleans a raw collision export and a raw weather feed into two
stored tables (``weather`` and ``accidents``), labels each crash serious or
minor, links it to that day's weather, reports where and when serious crashes
concentrate, and trains class-balanced severity classifiers on a chronological
split.  Every job is a DataFrame plan; see README.md for the list.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
