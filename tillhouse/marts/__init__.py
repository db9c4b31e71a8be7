"""Reporting data marts built on the star schema, and their delivery."""
