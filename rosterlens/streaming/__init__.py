"""Structured Streaming jobs that incrementally update stored tables as pulls arrive.

No job uses a watermark, because corrections that arrive months late must still be applied. Results
are independent of batch boundaries, arrival order and restarts.
"""
