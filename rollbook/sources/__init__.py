"""Readers for tables and delivered files, and writers for exports and new table versions."""
