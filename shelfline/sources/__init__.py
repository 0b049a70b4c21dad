"""Readers, parsers and loads of the shop's input tables, and table sinks."""
