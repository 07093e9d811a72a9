"""Readers and writers: stored tables, raw vendor CSV lines, backup exports."""
