"""Commodity and digital-metal prices: scores, histories, forecasts, validation and market metrics."""
