"""Coded events (subject, action, object and location): map tables, activity metrics and actor networks."""
