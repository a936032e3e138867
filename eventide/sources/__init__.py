"""Readers, parsers and writers for the shop's event feeds."""
