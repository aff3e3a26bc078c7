"""Readers and writers: declared-schema scans, CSV, GeoJSON, JSON records, keyed tables."""
