"""Air pollution exposure: the air quality index, ozone metrics and exceedance episodes."""
