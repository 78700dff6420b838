"""Convert address text to coordinates: parsing, candidate joins, scoring and interpolation."""
