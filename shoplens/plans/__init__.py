"""Whole jobs: read a lake folder, run operators, return or publish the result."""
