"""Gaussian kernel computation, kernel approximations and kernel ridge regression.

A points DataFrame has a unique ``point_id`` and a ``vec`` of finite numbers. Some operators also require
a ``set_id`` that groups points into datasets, or a label ``y``, as noted in their documentation.
"""
