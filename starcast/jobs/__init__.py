"""Batch jobs that read or persist state in caller-specified directories."""
