"""Readers and writers for the tables the jobs consume and produce."""
