"""Test suite for curbside."""
