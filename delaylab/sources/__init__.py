"""Readers and writers for landing zone files, input tables and published outputs."""
