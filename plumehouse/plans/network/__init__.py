"""Monitoring network analysis: site activity over time, site proximity, and spatial interpolation between sites."""
