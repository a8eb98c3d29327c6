"""Batch jobs that build and maintain the measurement dataset."""
