"""Identity resolution: find the stored student ids that refer to the same student."""
