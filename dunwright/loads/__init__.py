"""Jobs that load extracts and feeds into stored tables. Each is safe to interrupt and rerun."""
