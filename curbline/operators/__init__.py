"""Generic distributed operators with no street- or address-specific logic."""
