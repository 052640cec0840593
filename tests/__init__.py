"""Tests for cartlake. ``TEST_DATA_DIR`` must point to the directory of sample datasets."""
