"""marketstream: retail purchase and stock trade analytics on Spark.

Every operator is a plain function from DataFrame to DataFrame (composable with
``DataFrame.transform``); the same stateless code serves batch tables and
Structured Streaming sources.  Jobs in :mod:`marketstream.plans` wire the
operators to tables, and :mod:`marketstream.streaming` runs them as checkpointed
streams.
"""

__version__ = "0.1.0"
