"""Idempotent table writers that are safe across reruns and micro-batch retries."""
