"""Readers for the billing inputs: extracted tables, landed files and folders."""
