"""Models trained on historical trajectory data."""
