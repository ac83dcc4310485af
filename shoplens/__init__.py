"""shoplens: product analytics for e-commerce clickstream events and orders on Spark.

The package loads raw event and order tables from a data lake, curates them,
computes the headline KPIs, funnels, conversion, product rankings, retention and
data-quality reports, and publishes tables and results for BI tools. Every
operator is a plain function from DataFrames to a DataFrame, so Catalyst plans
the whole job and the work runs on the executors.

Sub-packages:

* ``sources``   -- readers and writers: Parquet and CSV lake folders, landing
  CSV lines, table registration and result export.
* ``functions`` -- shared column expressions (exact money sums, half-away
  rounding of ratios, funnel flags, week starts, CSV field parsing).
* ``operators`` -- the analytical and curation operators over DataFrames.
* ``plans``     -- whole jobs that read a lake folder and run one operator or
  a chain of them (the entry points a scheduler calls).
* ``streaming`` -- Structured Streaming versions of ingest and the running
  reports, with checkpointed progress.
"""

__version__ = "0.1.0"
