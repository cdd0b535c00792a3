"""Batch jobs that load raw inputs into the lake, and the lake into the dimensional model."""
