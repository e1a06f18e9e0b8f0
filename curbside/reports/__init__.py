"""Business reports on demand, drivers, vendors and tariffs."""
