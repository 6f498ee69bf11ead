"""Readers: migration inventory tables, listing documents and file trees."""
