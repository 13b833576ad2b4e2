"""Feed ingestion: text parsing, order validation, and sequencing of notices and updates."""
