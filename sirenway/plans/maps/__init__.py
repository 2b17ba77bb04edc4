"""Build map tables by joining segment averages to road vertices and computing marker sizes."""
