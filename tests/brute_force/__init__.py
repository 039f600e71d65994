"""Naive single-process reference implementations of logic SQL cannot express, and tests comparing jobs with them."""
