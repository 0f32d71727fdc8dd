"""Batch jobs: read the raw tables of a source folder and compose operators end to end.

Functions named ``run_*`` take ``(spark, source_dir)`` and return a DataFrame. Where a job's result
can be stated in plain SQL, the SQL sits beside it as a constant; it is written for DuckDB with
each raw table registered as a view under its own name, and tests compare the job with it.
"""
