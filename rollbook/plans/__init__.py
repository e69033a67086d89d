"""Jobs and reports, organized by domain.

Each module contains DataFrame transformations, and entry points that read, write and validate data.
Functions that take `(spark, data_dir)` are convenience wrappers: they run the same code on a directory of tables
with default parameters, and write any output to a new directory in the cluster's shared storage.
"""
