"""Composed jobs: the batch refresh, the scheduled hourly run and incremental merges."""
