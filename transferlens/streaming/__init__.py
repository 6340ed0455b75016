"""Structured Streaming jobs that keep stored tables up to date.

None of them sets a watermark, because corrections can arrive weeks late and late data must not be dropped.
"""
