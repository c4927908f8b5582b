"""Global export jobs: the export score, detail tables, market structure, supplier networks and data quality."""
