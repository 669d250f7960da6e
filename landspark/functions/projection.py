"""Transverse Mercator projection (UTM on WGS84) as staged DataFrame columns.

The forward and inverse maps use the sixth-order Krueger series (Karney 2011,
"Transverse Mercator with an accuracy of a few nanometers"). Each step is added
with its own ``withColumns`` so every intermediate is computed once: composing
the series as one nested Column expression would repeat shared subterms.

The columns stay inside whole-stage code generation (plain arithmetic and
trigonometry), so projection costs one Project per stage and no shuffle.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563

_counter = itertools.count()


def _series_constants():
    f = WGS84_F
    n = f / (2.0 - f)
    e2 = f * (2.0 - f)
    e = math.sqrt(e2)
    big_a = WGS84_A / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0 + n**6 / 256.0)
    alpha = [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288 + 7891 * n**6 / 37800,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630 - 1983433 * n**6 / 1935360,
        61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
        49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
        34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
        212378941 * n**6 / 319334400,
    ]
    beta = [
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360 - 81 * n**5 / 512 + 96199 * n**6 / 604800,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440 + 46 * n**5 / 105 - 1118711 * n**6 / 3870720,
        17 * n**3 / 480 - 37 * n**4 / 840 - 209 * n**5 / 4480 + 5569 * n**6 / 90720,
        4397 * n**4 / 161280 - 11 * n**5 / 504 - 830251 * n**6 / 7257600,
        4583 * n**5 / 161280 - 108847 * n**6 / 3991680,
        20648693 * n**6 / 638668800,
    ]
    return e, e2, big_a, alpha, beta


E, E2, BIG_A, ALPHA, BETA = _series_constants()


def _tmp() -> str:
    return f"__tm{next(_counter)}_"


def utm_forward(df: DataFrame, lon: str, lat: str, x: str, y: str, params: Params = DEFAULT) -> DataFrame:
    """Add columns ``x``, ``y`` (metres) projected from degree columns ``lon``, ``lat``."""
    p = _tmp()
    k0a = params.utm_k0 * BIG_A
    out = df.withColumns(
        {
            p + "s": F.sin(F.radians(F.col(lat))),
            p + "lam": F.radians(F.col(lon) - F.lit(params.utm_lon0)),
        }
    )
    s = F.col(p + "s")
    out = out.withColumns(
        {
            p + "t": F.sinh(F.atanh(s) - F.lit(E) * F.atanh(F.lit(E) * s)),
            p + "cl": F.cos(F.col(p + "lam")),
            p + "sl": F.sin(F.col(p + "lam")),
        }
    )
    t, cl, sl = F.col(p + "t"), F.col(p + "cl"), F.col(p + "sl")
    out = out.withColumns(
        {
            p + "xi": F.atan2(t, cl),
            p + "eta": F.asinh(sl / F.sqrt(t * t + cl * cl)),
        }
    )
    xi, eta = F.col(p + "xi"), F.col(p + "eta")
    sx = eta
    sy = xi
    for j, a in enumerate(ALPHA, start=1):
        sx = sx + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        sy = sy + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    out = out.withColumns(
        {
            x: F.lit(params.utm_false_easting) + F.lit(k0a) * sx,
            y: F.lit(params.utm_false_northing) + F.lit(k0a) * sy,
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def utm_inverse(df: DataFrame, x: str, y: str, lon: str, lat: str, params: Params = DEFAULT, newton_steps: int = 3) -> DataFrame:
    """Add columns ``lon``, ``lat`` (degrees) from UTM metre columns ``x``, ``y``."""
    p = _tmp()
    k0a = params.utm_k0 * BIG_A
    out = df.withColumns(
        {
            p + "xi": (F.col(y) - F.lit(params.utm_false_northing)) / F.lit(k0a),
            p + "eta": (F.col(x) - F.lit(params.utm_false_easting)) / F.lit(k0a),
        }
    )
    xi, eta = F.col(p + "xi"), F.col(p + "eta")
    dxi = xi
    deta = eta
    for j, b in enumerate(BETA, start=1):
        dxi = dxi - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        deta = deta - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    out = out.withColumns({p + "xp": dxi, p + "ep": deta})
    xp, ep = F.col(p + "xp"), F.col(p + "ep")
    out = out.withColumns(
        {
            p + "lam": F.atan2(F.sinh(ep), F.cos(xp)),
            p + "taup": F.sin(xp) / F.sqrt(F.sinh(ep) * F.sinh(ep) + F.cos(xp) * F.cos(xp)),
        }
    )
    out = out.withColumn(p + "tau0", F.col(p + "taup"))
    taup = F.col(p + "taup")
    for i in range(newton_steps):
        tau = F.col(f"{p}tau{i}")
        sig = F.sinh(F.lit(E) * F.atanh(F.lit(E) * tau / F.sqrt(F.lit(1.0) + tau * tau)))
        out = out.withColumn(p + "sig", sig)
        sg = F.col(p + "sig")
        out = out.withColumn(
            p + "taui", tau * F.sqrt(F.lit(1.0) + sg * sg) - sg * F.sqrt(F.lit(1.0) + tau * tau)
        )
        ti = F.col(p + "taui")
        step = (
            (taup - ti)
            / F.sqrt(F.lit(1.0) + ti * ti)
            * (F.lit(1.0) + F.lit(1.0 - E2) * tau * tau)
            / (F.lit(1.0 - E2) * F.sqrt(F.lit(1.0) + tau * tau))
        )
        out = out.withColumn(f"{p}tau{i + 1}", tau + step)
    out = out.withColumns(
        {
            lon: F.lit(params.utm_lon0) + F.degrees(F.col(p + "lam")),
            lat: F.degrees(F.atan(F.col(f"{p}tau{newton_steps}"))),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def approx_easting(lon: Column, lat: Column, params: Params = DEFAULT) -> Column:
    """Rounded approximate easting; used only as a per-feature anchor to keep sums small."""
    return F.round(
        F.lit(params.utm_false_easting)
        + (lon - F.lit(params.utm_lon0)) * F.lit(111319.49 * params.utm_k0) * F.cos(F.radians(lat))
    )


def approx_northing(lat: Column, params: Params = DEFAULT) -> Column:
    """Rounded approximate northing; per-feature anchor like :func:`approx_easting`."""
    return F.round(lat * F.lit(110574.0 * params.utm_k0))
