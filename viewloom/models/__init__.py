"""Warehouse models, from staging to the star schema, defined as DataFrame transformations."""
