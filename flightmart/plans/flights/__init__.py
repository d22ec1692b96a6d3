"""Jobs that process the flight-status feed, from raw responses to warehouse tables."""
