"""Whole jobs built from the operators: query, manage, migrate, bootstrap and publish."""
