"""Column-expression helpers: grid cells, wall-clock times, distances, text."""
