"""Data jobs, one module per subject area."""
