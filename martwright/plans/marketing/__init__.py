"""Marketing jobs: client ingestion and updates, and the client activity and spend mart."""
