"""Readers and writers for input datasets, staged CSV, warehouse tables and export targets."""
