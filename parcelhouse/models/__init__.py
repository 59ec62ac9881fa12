"""Data models for the parcel network, with each table defined as a transformation of its inputs."""
