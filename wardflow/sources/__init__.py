"""Typed scans of the clinical and usage tables, and the table sinks."""
