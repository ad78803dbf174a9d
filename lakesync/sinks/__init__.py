"""The lake on disk: partitioned base, pending change batches, run ledger and validations."""
