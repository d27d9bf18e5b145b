"""Readers with declared schemas, archive decoding, and the stores jobs write."""
