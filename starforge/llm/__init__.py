"""Text corpus preparation for language model training: filtering, cleaning, scoring and packing.

Nothing else in the library depends on this package.
"""
