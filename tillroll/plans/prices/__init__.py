"""Jobs that track prices over time and compare them across stores."""
