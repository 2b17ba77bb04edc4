"""Join incidents to weather and traffic by time and location."""
