"""Text corpus preparation for LLM training: filtering, deduplication, mixing, packing and search.

Nothing else in the library depends on this package.
"""
