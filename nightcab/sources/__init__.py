"""Readers, writers and catalog registration for the project's tables."""
