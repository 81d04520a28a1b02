"""Read-only analyses of the warehouse and of staged rows."""
