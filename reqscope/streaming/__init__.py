"""Structured Streaming versions of the alert rules, rollups and file ingest.

Every streaming job keeps its progress and window state in a checkpoint folder
and writes each micro-batch to a folder named by its batch id (overwriting it
if the batch is replayed after a failure), so a restart from the checkpoint
neither repeats nor loses output.
"""
