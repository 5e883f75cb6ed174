"""Readers for the engine's input tables and the configuration they carry."""
