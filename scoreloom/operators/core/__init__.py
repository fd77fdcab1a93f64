"""Building blocks for distributed order statistics, joins and matrix operations."""
