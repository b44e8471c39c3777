"""Readers for raw input files and site tables, and storage for job outputs."""
