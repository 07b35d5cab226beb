"""Readers for relational databases, table directories, dictionary sheets, manifests and downloaded files."""
