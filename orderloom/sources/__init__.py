"""Readers for the source tables, and writers for stored tables and exports."""
