"""Column expressions shared by the batch, streaming and dashboard jobs."""
