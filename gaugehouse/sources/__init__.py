"""Readers for landing folders, archive tables and the underlying file system."""
