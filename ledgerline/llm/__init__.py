"""Preparation of training text: de-duplication, filtering, extraction, mixing and formatting."""
