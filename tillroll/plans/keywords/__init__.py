"""Jobs that apply the keyword list and report on its quality."""
