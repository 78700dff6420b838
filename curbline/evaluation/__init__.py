"""Evaluation of Curbline and other geocoders against ground-truth coordinates."""
