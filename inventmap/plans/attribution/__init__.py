"""Jobs that attribute patents to areas using inventor coordinates."""
