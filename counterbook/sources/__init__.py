"""Declared table specs, typed readers and versioned table writers."""
