"""Structured Streaming jobs over landed order and order-line files.

Landed files are read with the file stream source, oldest modification time
first, a bounded number of files per micro-batch.  Progress lives in the
checkpoint folder, so a stopped job resumes where it left off.
"""
