"""Readers for landed snapshot documents, wire payloads and grid archives."""
