"""Batch jobs that apply operators to the persisted data layers."""
