"""Crash-safe table writers: an interrupted job never corrupts the data visible to readers.

Caller-supplied paths are never overwritten or deleted. Data is always written to a new folder, and
a small manifest, committed last, records which folders are current.
"""
