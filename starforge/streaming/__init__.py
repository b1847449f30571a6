"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job returns its running query and resumes from its checkpoint on restart. No job uses a
watermark, because publishers revise old periods years later and late data must never be dropped.
For the same reason state never expires, so each job stores its state in its output table.
"""
