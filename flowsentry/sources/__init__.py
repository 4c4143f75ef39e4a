"""Readers for the stored tables and the raw formats they carry."""
