"""DataFrame operators of the reconciliation, quality checks, audit queries and mail ingestion."""
