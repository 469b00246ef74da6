"""Warehouse jobs for loading data, building models, applying corrections and serving results."""
