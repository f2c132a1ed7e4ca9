"""Readers of the landed feeds: tables of landed rows, landing folders and files."""
