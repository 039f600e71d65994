"""Jobs that fit and evaluate statistical models."""
