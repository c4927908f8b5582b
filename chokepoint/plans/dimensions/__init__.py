"""Manually maintained dimensions and other uploads: the commodity crosswalk, freight modes and typed CSV files."""
