"""Structured Streaming jobs that update results incrementally as files arrive.

Arbitrarily late data is accepted, so there are no watermarks. Each job stores its checkpoint and tables under one
output folder. When restarted with that folder, it resumes from the checkpoint without double-counting rows.
"""
