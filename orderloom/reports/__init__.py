"""Operational reports. These read from the source tables, never the curated tables."""
