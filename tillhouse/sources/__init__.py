"""Data sources and storage: schemas, file I/O, scratch space and stored tables."""
