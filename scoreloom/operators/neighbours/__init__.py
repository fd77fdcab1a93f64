"""Nearest-neighbour joins over a partitioned feature space."""
