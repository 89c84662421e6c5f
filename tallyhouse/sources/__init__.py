"""Readers and writers for all disclosure input and storage formats."""
