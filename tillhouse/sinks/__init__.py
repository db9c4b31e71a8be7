"""Output sinks: tables with idempotent writes, and targets for publishing marts."""
