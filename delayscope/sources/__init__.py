"""Readers for landed tables, topics, static schedule files and the warehouse."""
