"""Socioeconomic indicators by location: development index, poverty rate and population."""
