"""Structured Streaming versions of staging and the rollups."""
