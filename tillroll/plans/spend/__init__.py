"""Jobs that report spend totals and breakdowns by store and category."""
