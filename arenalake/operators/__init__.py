"""Table-level operators: flattening, staging, deduplication, checks, reshaping, calendars."""
