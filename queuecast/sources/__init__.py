"""Scans, stage tables and sinks."""
