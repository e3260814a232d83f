"""Readers and writers of the raw inputs."""
