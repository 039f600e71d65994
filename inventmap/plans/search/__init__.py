"""Jobs that process saved responses from the patent search API."""
