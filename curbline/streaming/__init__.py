"""Geocoding address files as they arrive in a folder."""
