"""Readers and writers: typed table scans, ingest with quarantine, backups, exports."""
