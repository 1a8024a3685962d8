"""Dashboard data layer: filters, panels, search and precomputed selections."""
