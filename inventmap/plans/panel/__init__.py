"""Jobs that analyse the stored area, class and year panel."""
