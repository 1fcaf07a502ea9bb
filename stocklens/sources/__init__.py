"""Readers and writers for input tables, CSV exchange files, marts and partitioned tables."""
