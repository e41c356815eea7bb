"""DataFrame operators: ratings, features, teams, quality, knockout, odds, ingestion, models."""
