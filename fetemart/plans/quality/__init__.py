"""Data quality scores, constraint audits and profiling for the source sheets."""
