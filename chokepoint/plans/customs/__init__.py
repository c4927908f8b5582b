"""Customs import jobs for a single country: the import score, drill-downs, line-item tables and a forecast."""
