"""storepulse: real-time retail analytics on Spark.

Daily active devices, order revenue, coupon-abuse alerts, a wide sales table
and faceted sale search, computed with DataFrames, Spark SQL and Structured
Streaming over app logs, order/user topics and a database change log.

Layout:
    sources/    table and stream readers with explicit schemas
    functions/  column expressions (dates, money, masking, tokens, shares)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the queries, one function per query taking (spark, root)
    streaming/  the long-running jobs and their idempotent sinks
"""

__version__ = "0.1.0"
