"""Reusable DataFrame transformations. They use contracts but are not tied to a specific table."""
