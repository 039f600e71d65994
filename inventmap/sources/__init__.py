"""Readers for input tables and raw file formats, and the warehouse that jobs write to."""
