"""Command-line interface for running data lake jobs manually or from a scheduler."""
