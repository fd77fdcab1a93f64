"""Discrimination, calibration and stability of scores."""
