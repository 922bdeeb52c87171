"""Structured Streaming jobs that incrementally update bronze tables, models and running counts.

No job sets a watermark: commits can arrive months late, and no row may be dropped. Each job checkpoints to the
warehouse and tags its writes with the micro-batch ID, so a restart neither loses nor duplicates data.
"""
