"""Batch jobs. Each takes its input and output paths and logs a summary of the run."""
