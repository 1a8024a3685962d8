"""Models trained on the archive and evaluated on held-out data."""
