"""Inputs and storage: table reader, delivered-file reader, extract parsing
and reports, and the stored fact table."""
