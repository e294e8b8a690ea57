"""Typed readers and writers for the market tables."""
