"""Reports for learner program administrators."""
