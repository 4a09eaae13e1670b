"""Rated, geolocated directories of service providers, built as Spark jobs.

The package turns raw provider lists, a landed ratings history, logged
place-search calls and place-details locations into Bronze, Silver and Gold
tables: the newest rating per provider, a quality tier, the great-circle
distance from a fixed centre and a radius flag, plus the monitoring and
history reports a data team needs around that pipeline.

Layout:

* ``functions``  Column -> Column building blocks (tiers, distance, search text,
  response classification).
* ``operators``  DataFrame -> DataFrame steps (latest rating, directory joins,
  quarantines, reports).
* ``sources``    Reading and writing tables, CSV files, partitioned history and
  catalog views.
* ``plans``      Runnable jobs: each ``run_<name>(spark, tables_dir)`` reads the
  input tables from a folder and returns its result as a DataFrame.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
