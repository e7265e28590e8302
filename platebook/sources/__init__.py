"""Readers: the export tables, real CSV exports on disk, and uploaded files."""
