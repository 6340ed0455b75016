"""Readers for transfer tables and CSV exports, and writers that make jobs safe to rerun."""
