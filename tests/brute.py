"""Plain-Python reimplementations used as independent references in tests.

They follow the written rules step by step on one machine: clean, rank,
split recursively, scale, and lay out ordered encrypted bounds.
"""

from __future__ import annotations

import math
import re

NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def kept(text):
    if text is None:
        return None
    s = text.strip(" \t\r\n")
    if not NUMERAL.fullmatch(s):
        return None
    v = float(s)
    if not math.isfinite(v):
        return None
    return 0.0 if v == 0 else v


def buckets(values, threshold):
    """Leaves (lo, hi, depth) of the worst-fit split tree over the distinct values."""
    pts = sorted(set(values))
    out = []
    stack = [(0, len(pts) - 1, 0)]
    while stack:
        lo, hi, depth = stack.pop()
        if hi - lo + 1 <= threshold:
            out.append((lo, hi, depth))
            continue
        g = (pts[hi] - pts[lo]) / float(hi - lo)
        b = pts[lo] - g * float(lo)
        best = None
        for p in range(lo + 1, hi):
            key = (-abs(g * float(p) + b - pts[p]), abs(2 * p - lo - hi), p)
            if best is None or key < best:
                best = key
        p = best[2]
        stack.append((lo, p, depth + 1))
        stack.append((p, hi, depth + 1))
    return sorted(out), pts


def ordered_key(values, threshold):
    """Per bucket: (min_value, max_value, n, q, z, k, min_enc, max_enc)."""
    leaves, pts = buckets(values, threshold)
    rows = []
    for lo, hi, _ in leaves:
        v0, v1 = pts[lo], pts[hi]
        g = (v1 - v0) / float(hi - lo)
        b = v0 - g * float(lo)
        q = 0.0 if b == 0 else g / (2 * b)
        w = v1 - v0
        zmin = 2.0 if q >= 0 else 2 / (1 + q * (2 * w - 1))
        d = q * w * w + w
        n = sum(1 for x in values if v0 <= x <= v1)
        rows.append([v0, v1, n, q, zmin, d, zmin * d])
    k = max(r[6] for r in rows)
    kk = k if math.isfinite(k) and k > 0 else 1.0
    pmin = pts[0]
    run = pmin
    out = []
    for i, (v0, v1, n, q, zmin, d, _) in enumerate(rows):
        t = (k * n) / d
        z = t if t > zmin else zmin
        lo_enc = run
        run = run + kk * n
        out.append((v0, v1, n, q, z, k, lo_enc, run))
    return out


def encrypt(x, key):
    for i, (v0, v1, _, _, _, _, e0, e1) in enumerate(key):
        last = i == len(key) - 1
        if v0 <= x < v1 or (last and x == v1):
            return e0 + ((x - v0) / (v1 - v0)) * (e1 - e0)
    return None
