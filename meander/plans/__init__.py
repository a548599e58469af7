"""Batch jobs.

Jobs that take ``(spark, data_dir)`` read the tables defined in ``meander.sources.tables`` from that
directory. Where a job can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB
reference query that the tests compare its output against.
"""
