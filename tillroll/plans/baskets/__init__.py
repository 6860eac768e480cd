"""Market basket analysis jobs. A basket consists of the lines bought in one store at one time."""
