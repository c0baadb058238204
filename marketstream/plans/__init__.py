"""Jobs: each reads its input tables from a folder and returns its result.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
input tables (``purchase_feed.parquet``, ``stock_trades.parquet`` ...).
Jobs that own a durable output write it below ``spark.checkpoint.dir`` and
return what they wrote.
"""
