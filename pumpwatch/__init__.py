"""Call-record fraud screening and video work-list jobs on Spark.

The package is organised by role:

* ``sources``   -- readers and writers of the raw inputs (call files, tables).
* ``functions`` -- column expressions shared by several jobs (number parsing,
  clock arithmetic, hour bands, text rules, distributed numbering).
* ``operators`` -- DataFrame -> DataFrame steps: cleaning, caller profiles,
  per-call context, the 67 caller features, scaling, k-means and its scores,
  the fraud report, and the work-list and video steps.
* ``plans``     -- whole jobs that chain operators and write their tables.
* ``streaming`` -- incremental and Structured Streaming ingestion.

Every function takes DataFrames (or a SparkSession and paths) and returns
DataFrames; nothing collects data rows to the driver.
"""

__version__ = "0.1.0"
