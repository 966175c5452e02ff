"""Batch and streaming readers for tables, card files, logs and message topics."""
