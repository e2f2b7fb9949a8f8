"""Readers and writers: stored tables, zone files, match files and topics,
rate documents and probe requests."""
