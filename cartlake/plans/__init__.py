"""Batch jobs that combine operators and store the result in a lake."""
