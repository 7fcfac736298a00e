"""Column expressions over the activity log, built from native Spark functions only."""
