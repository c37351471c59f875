"""Structured Streaming jobs: the sensor message consumer and publisher."""
