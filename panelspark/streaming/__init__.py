"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark: official statistics are revised years later, so late data must never
be dropped. Results are independent of arrival order, batch boundaries and restarts.
"""
