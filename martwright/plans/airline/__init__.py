"""Airline reports: fleet, delays, occupancy, fares and the route network."""
