"""Individual job steps that can be run in isolation.

When a district asks how a student's output was derived, use these to inspect the relevant step for all students.
They call the same code as the full job.
"""
