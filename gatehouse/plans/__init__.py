"""End-to-end runs composed from the operators: one load, retries, daily replays."""
