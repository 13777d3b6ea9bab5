"""carryover: record migration and data-quality jobs on Spark.

The library moves employer, worker and periodic-return records from a
relational source into a keyed target. Every step is a lazy DataFrame
operator: select a cohort, join, keep one row per key, clean and map
columns, validate, apply keyed upserts, updates and deletes with rejects,
reconcile, profile the sources and suggest column-to-field mappings.

Sub-packages:

* ``sources``   - readers with explicit schemas, catalogs, CSV/JSON sinks.
* ``functions`` - column expressions (text, keys, dates, flags, codes).
* ``operators`` - reusable DataFrame -> DataFrame operators.
* ``plans``     - the jobs built from them, each a function of
                  ``(spark, source_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
