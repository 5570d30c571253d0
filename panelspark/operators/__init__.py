"""Domain-neutral DataFrame operators for entity-by-period panels."""
