"""doorstep: a PySpark warehouse for store-to-door grocery delivery orders.

The library turns Parquet order exports (one row per order x item x courier
leg) into nine keyed warehouse tables, checks them against the warehouse
constraints, upserts them with a deterministic version rule, and builds two
daily marts (store performance and item sales) plus a set of operational
reports.  Every job is a DataFrame plan; only file names and counters ever
reach the Spark driver.
"""

__version__ = "0.1.0"
