"""Readers and writers: raw extracts, stored warehouse tables, loads."""
