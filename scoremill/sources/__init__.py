"""Readers and writers for input tables, deliveries, training sets, logs and scratch space."""
