"""Jobs that transform a district's extracts into input files for the importer."""
