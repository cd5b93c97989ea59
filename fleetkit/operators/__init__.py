"""Reusable joins and sequence helpers: grid-cell distance, k-nearest and point-in-polygon joins; bucketed neighbour windows."""
