"""Jobs that load, merge, normalize, promote and export Silver line items."""
