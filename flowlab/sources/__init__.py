"""Readers for landed flow tables and capture CSV folders."""
