"""Structured Streaming jobs. Each starts one query and returns it.

All jobs resume from their checkpoint without losing or duplicating input. Errors are not caught:
a failed batch terminates its query and is replayed on restart.
"""
