"""Batch jobs that read sources, apply operators and publish stored tables."""
