"""Data-quality and sales-analytics jobs for wholesale order data on Spark.

Modules:
    functions   column expressions and shared statistics
    sources     declared schemas, readers, writers, published views
    operators   profiling, cleaning, features, outliers, validation
    plans       analytics views, business reports, KPIs, the preparation job
    streaming   checked intake of new orders as a stream
    jobs        one entry point per job, taking (spark, data folder)
"""
