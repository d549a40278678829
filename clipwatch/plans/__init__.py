"""The analyses: audit, activity metrics, reconciliation, exact interval metrics and stage runs."""
