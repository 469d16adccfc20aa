"""Readers for source tables, and storage for tables and map layers."""
