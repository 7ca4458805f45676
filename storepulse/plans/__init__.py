"""The queries.  Each takes ``(spark, root)`` plus keyword parameters with
defaults, reads the raw tables under ``root`` and returns a DataFrame."""
