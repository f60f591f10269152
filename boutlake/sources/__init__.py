"""Readers and writers of raw tables and stored datasets."""
