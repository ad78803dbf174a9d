"""lakesync: keep a day-partitioned lake table in step with a mutable source table.

The library is a set of DataFrame functions plus a few batch and streaming jobs:

* ``sources``   - declared-schema table reads, lake scans and parallel JDBC extraction.
* ``functions`` - column expressions: day partitions, soft-delete markers, zone-free timestamp text.
* ``operators`` - DataFrame -> DataFrame building blocks: newest version per key, the current
  lake, merges, reconciliation, ledger and file-listing analyses.
* ``sinks``     - the lake layout on disk: partitioned base, pending change batches, run ledger.
* ``sync``      - the sync jobs: full load, incremental runs, compaction, repair, consolidation.
* ``plans``     - jobs over a folder of tables, one function ``(spark, tables_dir) -> DataFrame`` each.
* ``streaming`` - Structured Streaming versions of the upsert and change-feed jobs.
"""
