"""Batch jobs that run the plans and maintain the output tables."""
