"""Consolidate, validate and correct school districts' student records on Spark."""

__version__ = "0.1.0"
