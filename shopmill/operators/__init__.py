"""Reusable, skew-safe DataFrame transformations. None shuffles all rows for a key to one task."""
