"""Default parameters for jobs and reports."""

from datetime import datetime

# Default as-of time for the built-in reports. It is fixed so that reruns are reproducible.
AS_OF = datetime(2022, 3, 1, 12)

EPISODE_FILE_MASK = "SKR*.csv"
ASSESSMENT_FILE_MASK = "*.csv"

# Files and directories whose names contain this marker have already been processed.
PROCESSED_MARKER = "-processed"
