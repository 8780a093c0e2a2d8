"""Readers and writers for session tables, CSV exchange files, field uploads and stored results."""
