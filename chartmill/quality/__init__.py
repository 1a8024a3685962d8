"""Declarative data quality checks on the models, and audits of ingested data."""
