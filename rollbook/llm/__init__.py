"""Text corpus preparation for language model training: filter, deduplicate, mix, tokenize and pack.

Each operator has its own module, and `queries` applies them to a directory of tables. The rest of the library
doesn't depend on this package.
"""
