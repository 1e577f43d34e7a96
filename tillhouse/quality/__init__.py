"""Data-quality checks, audits and profiles."""
