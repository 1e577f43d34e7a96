"""Tillhouse: a payments data warehouse on PySpark."""
