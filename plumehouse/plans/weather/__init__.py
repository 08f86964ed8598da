"""Gas and weather readings joined by site and time."""
