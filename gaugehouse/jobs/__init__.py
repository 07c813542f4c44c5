"""Batch jobs that process data from a landing folder or a warehouse."""
