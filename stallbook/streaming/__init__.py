"""Streaming jobs that keep the warehouse, the mart and live reports current."""
