"""Commodity supply-risk analytics on Spark: transforms raw feeds into curated tables and banded risk scores."""
