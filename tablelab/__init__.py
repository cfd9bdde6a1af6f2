"""tablelab: analytics jobs for seven small-table domains, written as Spark DataFrame plans.

Subpackages:

* ``sources``   -- declared schemas, table readers, repeatable table loads, JDBC extraction.
* ``functions`` -- column-level helpers (lookups, labels, text cuts, repeatable hashing).
* ``operators`` -- generic ``DataFrame -> DataFrame`` building blocks (profiling, imputation,
  encoding, z-scores, row position, distributions, metrics, models, time series).
* ``plans``     -- the domain jobs (sales, passengers, bills, flowers, housing, students, quotes),
  each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming loaders that keep the same tables current.
"""

__version__ = "0.1.0"
