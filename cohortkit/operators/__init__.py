"""Generic DataFrame operators over subjects with dated events."""
