"""Batch jobs that load downloaded data through the raw, fact, mart and summary layers."""
