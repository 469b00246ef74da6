"""Data sources and storage: schemas, readers, persisted tables and scratch space."""
