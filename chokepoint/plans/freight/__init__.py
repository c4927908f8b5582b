"""Freight indices: the shipping score, typed histories, validation and price impact."""
