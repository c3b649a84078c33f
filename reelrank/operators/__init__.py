"""Reusable DataFrame transformations for the viewing log, the catalogue and ranked lists."""
