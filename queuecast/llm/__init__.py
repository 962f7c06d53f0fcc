"""Operators for preparing training text: filtering, deduplication, mixing, scoring and tokenization.

Every operator takes and returns DataFrames.  Unless its docstring says
otherwise, a null text counts as an empty one, extra columns pass through
untouched, and an empty table gives an empty result.
"""
