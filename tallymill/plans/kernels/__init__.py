"""Gaussian kernel jobs over ``kernel_points``."""
