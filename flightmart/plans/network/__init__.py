"""Route network analysis: connectivity, hub ranking and optimal itineraries."""
