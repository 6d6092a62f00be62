"""Readers and writers: dumps, CSV and list files, remote tables and the core table store."""
