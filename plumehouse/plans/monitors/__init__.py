"""Per-monitor statistics and fault detection. A monitor is one instrument at a site reporting one parameter in one unit.

A monitor's hourly value is its maximum finite measurement in that hour, so duplicate rows do not affect it.
"""
