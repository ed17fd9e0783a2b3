"""Readers and writers: input tables, snapshots, CSV exports, versioned tables and the HTTP transport."""
