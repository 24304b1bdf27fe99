"""Readers for raw inputs: declared schemas, legacy text files, geocoder replies."""
