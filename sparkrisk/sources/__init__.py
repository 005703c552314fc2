"""Readers and writers for input tables, landing files, topics, models, logs and persisted tables."""
