"""Spark-native jobs for city sensor feeds, sparse integer matrices and link graphs.

The package is organised by role:

* ``sources``   - readers and writers for the tables and text formats;
* ``functions`` - column expressions shared by the jobs (slot patterns, strict
  number and time parsing, rounding and truncation rules);
* ``operators`` - DataFrame-to-DataFrame building blocks (totals, top-1,
  products, rank rounds, quality checks, sketches);
* ``plans``     - end-to-end queries and job entry points over a folder of
  tables;
* ``streaming`` - Structured Streaming versions of the sensor jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
