"""Inspect the inputs and intermediate stages of the map jobs to trace a map value back to its source."""
