"""Multi-step jobs: the idempotent load of sheet batches into the fact table."""
