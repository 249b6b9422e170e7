"""Batch jobs that save models, export data or update tables."""
