"""Jobs that validate receipts and item lines, and recover data lost in standard cleaning."""
