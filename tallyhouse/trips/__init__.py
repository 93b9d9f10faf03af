"""Bike-share trip analytics for riders, routes, stations and fleet usage."""
