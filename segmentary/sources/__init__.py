"""Table scans, derived inputs and the append-only run tables."""
