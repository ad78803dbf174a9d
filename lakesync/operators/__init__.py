"""DataFrame -> DataFrame building blocks of the replication job."""
