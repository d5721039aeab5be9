"""Readers and writers: log text files, the stored tables and the result sinks."""
