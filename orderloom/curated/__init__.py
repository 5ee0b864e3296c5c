"""Validation rules, transformations and loads for the curated customer, product, order and line tables."""
