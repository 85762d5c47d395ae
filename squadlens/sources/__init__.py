"""Readers and writers: table scans, raw CSV lines, batch history folders, JDBC."""
