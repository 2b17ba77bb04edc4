"""Spatial jobs: grid aggregation, road snapping, incident proximity and road geometry."""
