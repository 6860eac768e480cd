"""Jobs that compute approximate aggregates from fixed-size sketches."""
