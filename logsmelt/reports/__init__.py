"""Read-only analyses of the bronze, silver and quarantine tables."""
