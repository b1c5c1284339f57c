"""Declarative row filters."""
