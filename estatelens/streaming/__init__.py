"""Structured Streaming jobs over arriving listing records.

Every job reads records as a file stream with the declared schema, keeps its
progress in a checkpoint under the shared folder, and writes its results to
tables so that a stopped job resumes where it left off.
"""
