"""Reports and jobs for flights, delays, airports and the route network."""
