"""Jobs that scan, inventory, compact and audit the raw receipt files."""
