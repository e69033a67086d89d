"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job reads Parquet files from an input directory and writes its tables and checkpoint under one output
directory. When restarted with the same directory, it resumes from the checkpoint. Districts send records years
late, so no job uses a watermark, and results are independent of batch boundaries and arrival order.
"""
