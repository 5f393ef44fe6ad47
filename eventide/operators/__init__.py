"""DataFrame operators: validation, constraints, loading, ingestion, dead letters, layout and seeding."""
