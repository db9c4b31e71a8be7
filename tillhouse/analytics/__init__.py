"""Approximate aggregates and statistical models that extend the marts."""
