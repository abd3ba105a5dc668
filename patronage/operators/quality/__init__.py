"""Data quality: declarative checks, constraint audits and reconciliations."""
