"""Reports on the traffic feed and on traffic conditions around incidents."""
