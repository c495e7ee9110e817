"""Readers and writers for landing folders, data lake zones, versioned tables and the CSV report."""
