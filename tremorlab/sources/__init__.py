"""Readers and writers: typed tables, delivered CSV lines, stage files and model history."""
