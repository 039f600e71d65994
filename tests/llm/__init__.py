"""Tests for the training-data operators and pipeline."""
