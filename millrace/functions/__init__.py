"""Column-level rules shared by batch and streaming jobs."""
