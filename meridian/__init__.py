"""Meridian: batch and streaming analytics on places, trips and ratings, built on Spark SQL.

Every public function maps DataFrames to DataFrames (or Columns to Columns), so Catalyst sees
the whole plan: filters reach the Parquet scan, projections are pruned, and aggregations run
partially before their shuffle. The packages are:

* ``meridian.sources``   -- table, CSV, JSON and GeoJSON readers and the CSV writer.
* ``meridian.functions`` -- column expressions: great-circle distance, day parts, tags, splits.
* ``meridian.operators`` -- reusable operators: ranking, pair search, point-in-polygon, similarity.
* ``meridian.plans``     -- the analyses, each a function of ``(spark, tables_dir)``.
* ``meridian.streaming`` -- incremental versions of the count and mean analyses.
"""

__version__ = "0.1.0"
