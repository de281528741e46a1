"""Readers for the log and its side inputs, the raw-line ingest, and the output sinks."""
