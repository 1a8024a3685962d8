"""Incremental tables that retain history or merge updates instead of a weekly full refresh."""
