"""Jobs that modify a warehouse. Each commits atomically, so it is safe to rerun."""
