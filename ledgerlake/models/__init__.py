"""Small Spark ML models trained on counts pre-aggregated from the full ledger."""
