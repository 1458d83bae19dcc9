"""Readers and writers for input tables, CSV landing files, JSON requests and the warehouse."""
