"""Readers and writers: test tables, GeoJSON collections and catalog snapshots."""
