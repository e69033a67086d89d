"""Data quality reports on issues in the extracts and how the consolidation jobs would silently handle them."""
