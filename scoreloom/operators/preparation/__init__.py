"""Splitting, imputing, scaling and rebalancing a training set."""
