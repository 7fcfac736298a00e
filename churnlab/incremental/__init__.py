"""Tables loaded and incrementally updated by batch jobs. All jobs here are idempotent."""
