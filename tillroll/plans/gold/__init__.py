"""Jobs that publish and refresh the Gold datasets for analysis."""
