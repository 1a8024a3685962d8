"""Chart metrics, market comparisons, credit graphs and sketches over the archive."""
