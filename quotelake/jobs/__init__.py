"""Jobs that write tables. Each takes a batch name and is idempotent for that batch."""
