"""Scans and writers for raw documents, landing tables and published marts."""
