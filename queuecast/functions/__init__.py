"""Scalar column expressions: parsing, wall-clock time, rounding and labels."""
