"""Readers and writers for tables, CSV uploads and fitted models."""
