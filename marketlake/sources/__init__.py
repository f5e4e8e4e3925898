"""Readers and writers: table folders, the landing store and CSV snapshots."""
