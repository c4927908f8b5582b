"""Market commentary on commodities, digital metals, agriculture and freight."""
