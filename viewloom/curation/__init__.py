"""Curation of cleaned data: label standardisation, catalogue conventions, history and privacy."""
