"""Farm, oil and industrial supply reports: the supply score, report-level changes and farm balances.

The score and the report-level tables apply different rules to the same feeds: they differ in date format
precedence, oil row filters and the definition of oil supply. Neither can be derived from the other.
"""
