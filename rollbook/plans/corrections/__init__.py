"""Corrections to the stored tables, with backups and validation."""
