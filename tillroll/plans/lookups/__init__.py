"""Jobs that find purchases by item and store."""
