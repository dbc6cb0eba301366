"""Readers for input feeds, and readers and writers for job outputs."""
