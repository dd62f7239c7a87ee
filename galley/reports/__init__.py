"""Batch reports over the silver fact tables and the raw feeds."""
