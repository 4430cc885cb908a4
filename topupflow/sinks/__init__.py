"""Writers: bulk log publish, the counter store, append-only batch tables and the ranking table."""
