"""Structured Streaming versions of the cohort and reason rollups."""
