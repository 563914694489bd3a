"""DataFrame-to-DataFrame operators over support data."""
