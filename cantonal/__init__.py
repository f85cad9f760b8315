"""Spark-native analytics for sales-tax declarations and other tables of keys and additive measures.

Sub-packages:

* ``sources``   - readers and writers: the declaration topic, yearly CSV extracts, stored totals,
                  shapes, the declaration table.
* ``functions`` - column expressions (decimal commas, periods, per-capita rates, bounding boxes).
* ``operators`` - reusable DataFrame operators (key totals, top-n with Other, histograms,
                  profiling, exact quantiles, positions, sampling, clustering).
* ``plans``     - the jobs composed from them, each a function of ``(spark, root)``.
* ``streaming`` - restart-safe Structured Streaming jobs (live totals, file following, live reports).
"""

__version__ = "0.1.0"
