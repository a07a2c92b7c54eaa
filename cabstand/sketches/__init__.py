"""Bounded-error sketches and deterministic sampling for very large tables."""
