"""Query plan inspection for performance tuning and tests."""
