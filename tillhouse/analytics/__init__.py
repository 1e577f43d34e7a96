"""Reports and analyses on top of the warehouse models."""
