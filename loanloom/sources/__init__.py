"""Readers and writers for table directories, CSV files, JSON bundles and images."""
