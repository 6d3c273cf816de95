"""Typed readers and writers for the order, telemetry and profile tables."""
