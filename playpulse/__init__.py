"""playpulse: engagement analytics for a children's learning app, built on Spark.

Raw JSON-lines app events are compacted, parsed, staged and enriched with each
user's subscription state at event time; a daily engagement mart is kept
current by incremental batch or streaming loads; reports, data-quality checks
and table reshaping operators run on top. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["session", "schemas"]
