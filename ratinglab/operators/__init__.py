"""Operators that transform DataFrames or fit models, independent of input paths."""
