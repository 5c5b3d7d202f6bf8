"""Readers and writers of request logs."""
