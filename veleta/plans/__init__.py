"""Jobs that compose operators and write to a store: ingestion, reports, maintenance, full runs."""
