"""Declared schemas, loaders and writers for the shop and marketplace tables."""
