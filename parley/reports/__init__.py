"""Report pages and analytics over the gold message table."""
