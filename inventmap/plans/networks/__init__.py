"""Jobs that analyse co-invention networks and the geographic concentration of inventors."""
