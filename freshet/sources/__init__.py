"""Schemas, readers, output tables and the shared scratch directory."""
