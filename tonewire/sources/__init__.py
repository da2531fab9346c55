"""Readers and writers: files, tables, message logs, databases and saved models."""
