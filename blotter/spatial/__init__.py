"""Spatial analysis of incidents: grid cells, census tracts, near repeats, service centers and emerging clusters."""
