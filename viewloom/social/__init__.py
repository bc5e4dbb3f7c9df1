"""Social media analytics for the catalogue: episode matching, sentiment and engagement."""
