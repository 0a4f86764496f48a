"""End-to-end queries over a folder of tables, and job entry points over
input and output locations.

Every query function takes ``(spark, tables_dir)`` and returns a DataFrame
without running it; job functions take explicit input and output paths and
write their results.  DuckDB SQL that states what a query returns sits beside
it as a ``*_SQL`` constant, over views named after the tables.
"""
