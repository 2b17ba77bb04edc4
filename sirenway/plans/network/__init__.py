"""Graph jobs on the road network, where segments are adjacent if they share an endpoint."""
