"""Readers and writers for input tables, CSV exports, lake layers and scratch storage."""
