"""Readers for raw tables and uploads, and storage for result tables."""
