"""Jobs that process the nested publication feed."""
