"""DataFrame -> DataFrame operators over per-series bar tables."""
