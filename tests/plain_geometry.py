"""Planar geometry on edge arrays (x1, y1, x2, y2), edge by edge, to compare results with."""

import numpy as np


def edge_distance(a, b):
    """Distance between segment arrays a (n,4) and b (m,4), pairwise minimum."""
    def pt_seg(px, py, s):
        dx, dy = s[:, 2] - s[:, 0], s[:, 3] - s[:, 1]
        l2 = dx * dx + dy * dy
        t = np.where(l2 > 0, ((px[:, None] - s[:, 0]) * dx + (py[:, None] - s[:, 1]) * dy) / np.where(l2 > 0, l2, 1), 0)
        t = np.clip(t, 0, 1)
        return np.hypot(px[:, None] - (s[:, 0] + t * dx), py[:, None] - (s[:, 1] + t * dy))

    d = np.minimum.reduce([pt_seg(a[:, 0], a[:, 1], b), pt_seg(a[:, 2], a[:, 3], b),
                           pt_seg(b[:, 0], b[:, 1], a).T, pt_seg(b[:, 2], b[:, 3], a).T])
    return d.min()


def is_inside(px, py, e):
    c = 0
    for x1, y1, x2, y2 in e:
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            c += 1
    return c % 2 == 1


def cross(a, b):
    for s in a:
        for t in b:
            o1 = (t[0] - s[0]) * (s[3] - s[1]) - (t[1] - s[1]) * (s[2] - s[0])
            o2 = (t[2] - s[0]) * (s[3] - s[1]) - (t[3] - s[1]) * (s[2] - s[0])
            o3 = (s[0] - t[0]) * (t[3] - t[1]) - (s[1] - t[1]) * (t[2] - t[0])
            o4 = (s[2] - t[0]) * (t[3] - t[1]) - (s[3] - t[1]) * (t[2] - t[0])
            if o1 * o2 < 0 and o3 * o4 < 0:
                return True
    return False
