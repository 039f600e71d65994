"""Jobs that process boundaries and coordinates."""
