"""Data tests, reconciliation and feed monitoring."""
