"""Tables that combine the monthly statistics with the flight feed."""
