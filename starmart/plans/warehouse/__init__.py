"""Extraction, validation, reloading and publishing across all subject areas."""
