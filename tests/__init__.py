"""Tests for the blotter package."""
