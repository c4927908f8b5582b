"""Cross-domain jobs: the risk board, scheduled refreshes, feed audits and rule comparisons."""
