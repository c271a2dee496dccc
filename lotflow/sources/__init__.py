"""Readers of stored feed responses, dealer uploads, archives and delimited text."""
