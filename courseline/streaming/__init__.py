"""Structured Streaming jobs that update tables incrementally instead of through nightly reruns.

Readings can arrive months late and none may be dropped, so no job sets a watermark. Each job
produces the same final table regardless of arrival order, batch boundaries or restarts.
"""
