"""Cricket feed tables, reports and flows composed from the generic operators."""
