"""Readers: the event tables, delimited and text files, message topics and generated sources."""
