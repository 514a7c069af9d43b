"""DataFrame operators: routing, windows, running aggregates, lateness, state."""
