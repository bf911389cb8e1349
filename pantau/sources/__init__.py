"""Typed readers and writers for the school tables."""
