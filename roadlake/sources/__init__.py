"""Readers of the raw feeds and writers of the lake's datasets."""
