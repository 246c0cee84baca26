"""Readers and writers: silver tables, manifests, export CSV files, control table, gold store."""
