"""Readers of the raw input tables and writers of result tables."""
