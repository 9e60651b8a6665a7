"""Readers for the text layouts: rating lines, packed records, stored
vector and matrix lines, edge lists and the JSON id dictionary."""
