"""Readers and writers of the source tables and of the job outputs."""
