"""Tests for the library. They require the TEST_DATA_DIR environment variable."""
