"""Reusable `DataFrame -> DataFrame` operators used to compose jobs."""
