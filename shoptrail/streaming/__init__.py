"""Structured Streaming jobs that update tables incrementally.

No job sets a watermark, because events can arrive days late and must not be dropped. Every job
resumes from its checkpoint and counts each row exactly once.
"""
