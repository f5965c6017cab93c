"""Structured Streaming pieces: decoding, lookups, windows, sessions, runners and lateness."""
