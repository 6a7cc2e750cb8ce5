"""Batch jobs that compose operators into pipelines, from input tables to stored results."""
