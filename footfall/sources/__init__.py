"""Readers, catalog registration, JDBC access and table writers."""
