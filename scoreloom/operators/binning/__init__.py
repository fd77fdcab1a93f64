"""Bin edges, weight of evidence (WoE), variable selection and points-based scorecards."""
