"""Structured Streaming jobs over log files that keep arriving.

Log files are immutable once they land (a server rotates them before they are shipped),
so the file source picks up each new file exactly once and records it in its checkpoint.
"""
