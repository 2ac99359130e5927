"""Batch jobs. Each takes its inputs, outputs and parameters as arguments."""
