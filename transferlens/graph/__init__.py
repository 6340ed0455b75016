"""Algorithms on the transfer graph. They run to convergence regardless of path length."""
