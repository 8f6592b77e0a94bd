"""Readers and writers: landed payloads, snapshot files and bronze tables."""
