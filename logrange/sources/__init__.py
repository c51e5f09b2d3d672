"""Readers for log tables, their metadata tables and live topics."""
