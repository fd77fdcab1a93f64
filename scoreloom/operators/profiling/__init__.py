"""Profiling, cleaning and testing the columns of a wide feature table."""
