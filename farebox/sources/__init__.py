"""Readers for raw tables, CSV files, saved API pages, the catalog and file metadata."""
