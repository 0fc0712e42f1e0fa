"""shopflow: real-time shop analytics on Spark.

App logs and database change entries become daily-active-device tables, orders
with masked phones and first-order flags, coupon-abuse alerts, a sale table joined
from out-of-order streams, and hourly dashboard reports.  The same DataFrame
operators serve live Structured Streaming jobs and batch backfills.

Layout:
  functions/   column expressions (dates, masking, money, ids)
  sources/     table readers, the keyed-merge table store, JDBC scans
  operators/   DataFrame -> DataFrame building blocks, one module per domain
  plans/       whole queries over a folder of input tables
  streaming/   Structured Streaming jobs and their runner
"""

__version__ = "0.1.0"
