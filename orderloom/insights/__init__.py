"""Full-history analyses that provide context for the operational reports."""
