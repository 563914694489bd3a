"""SQL-facing plans: registered table functions and lateral calls."""
