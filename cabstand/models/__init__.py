"""Warehouse models, from staging to marts, implemented as DataFrame transformations."""
