"""Readers for the input tables, the registry, the mailbox and spreadsheet files."""
