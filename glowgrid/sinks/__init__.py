"""Table writers: partitioned archives, versioned compaction, idempotent batch writes."""
