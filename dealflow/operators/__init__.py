"""DataFrame -> DataFrame operators: cleaning, per-deal sequences, history and
transitions, snapshot, marts, checks, activity and message reports, and estimates."""
