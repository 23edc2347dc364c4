"""tripstack: a layered (bronze, silver, gold) taxi-trip analytics library on PySpark.

Raw trip rows are ingested incrementally into bronze tables, cleaned under named
data-quality rules into silver, and summarised into gold reporting marts.  Every
step is an ordinary DataFrame or Structured Streaming job, so Catalyst plans it
and the cluster scales it.
"""

__version__ = "0.1.0"
