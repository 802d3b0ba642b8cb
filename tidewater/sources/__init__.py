"""Readers for warehouse tables and landed files."""
