"""Loads and jobs composed from the sources and operators."""
