"""clicklane: clickstream ingest, validation and reporting on Spark.

Raw collector lines (one JSON object per line) are classified once under a
JSON Schema document, then flattened into activity rows, counted into daily or
hourly reports, compared with a second typed feed, quarantined, exported and
maintained incrementally or as streams. Every operator is a function from
DataFrame to DataFrame made of built-in Spark expressions.
"""

__version__ = "0.1.0"
