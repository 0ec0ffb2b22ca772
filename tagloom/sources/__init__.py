"""Readers and writers for capture lines, stage tables, text reports and key/value files."""
