"""End-to-end jobs that read the input tables, apply operators, write outputs and return a result.

Every job takes a Spark session and ``tables``, the input directory. Jobs that write data also take
``output``, the directory for their tables and checkpoints. Reuse the same directory to resume a
previous run. If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides DuckDB reference queries used to test the corresponding job module.
"""
