"""Tests for the meander library."""
