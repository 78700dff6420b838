"""Tests for the curbline library."""
