"""End-to-end batch jobs that take paths, write their outputs and return their main result.

Every job can safely be interrupted at any point and rerun.
"""
