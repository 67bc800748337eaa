"""Readers and loaders for the raw inputs."""
