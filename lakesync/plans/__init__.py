"""Jobs over a folder of replication tables: each is ``(spark, tables_dir) -> DataFrame``.

Where a job's result can be stated in SQL, the module carries that SQL as a constant; it is
written for DuckDB over the same tables and serves as an independent check of the job.
"""
