"""Inputs and outputs: table loading, CSV dialects, raw-line parsing and staging."""
