"""Data profiles, constraint checks and audits that report which rows a load retains, drops or duplicates."""
