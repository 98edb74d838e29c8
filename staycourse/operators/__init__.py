"""Operators that transform DataFrames or fit bounded-size models to them."""
