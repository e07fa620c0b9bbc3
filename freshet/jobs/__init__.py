"""Batch jobs. Each takes storage paths, writes its outputs and is safe to rerun."""
