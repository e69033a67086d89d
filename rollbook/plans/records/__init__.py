"""Record-level jobs that join, forward-fill, deduplicate, version, archive and export the extracts."""
