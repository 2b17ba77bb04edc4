"""Estimates with error bounds: sketches of large feeds and bootstrap confidence intervals."""
