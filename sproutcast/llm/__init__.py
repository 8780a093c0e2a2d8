"""Text corpus preparation for language model training: filtering, deduplication, archives and packing.

Nothing else in the library depends on this package.
"""
