"""Read input tables and publish outputs."""
