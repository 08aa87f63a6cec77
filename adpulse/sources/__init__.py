"""Readers: the typed log and its side tables, raw log text, dictionaries, stored
profile and identity files, and stored geocoder answers."""
