"""Structured Streaming jobs whose results are independent of arrival order and restarts."""
