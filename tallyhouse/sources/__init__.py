"""Readers and writers: declared schemas, raw tables, JSON ingest, the generator, versioned tables."""
