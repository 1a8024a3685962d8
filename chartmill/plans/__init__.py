"""The weekly batch pipeline: load, staging views, marts and export."""
