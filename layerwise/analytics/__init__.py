"""Descriptive statistics for the records in a layer, computed exactly or estimated by sketches."""
