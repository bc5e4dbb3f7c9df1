"""Viewing behaviour: sessionisation, drop-off, concurrency and audience overlap between series."""
