"""WGS 84 longitude/latitude to Belgian Lambert 72 (EPSG:31370) metres, as column math.

Steps per vertex: WGS 84 geodetic to earth-centred cartesian, the seven-parameter
datum shift to BD72 (inverse of the published BD72 -> WGS 84 position-vector
shift, to first order), back to geodetic on the International 1924 ellipsoid
(Bowring's closed form), then the Lambert conformal conic with two standard
parallels. Everything is closed form, so it runs as JVM expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS 84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# International 1924 ellipsoid.
INTL_A = 6378388.0
INTL_F = 1 / 297.0
# BD72 -> WGS 84 shift: translations (m), rotations (arc seconds), scale (ppm).
TO_WGS84 = (-106.8686, 52.2978, -103.7239, 0.3366, -0.457, 1.8422, -1.2747)
# Lambert 72 projection parameters.
LAT_1 = 51.16666723333333
LAT_2 = 49.8333339
LAT_0 = 90.0
LON_0 = 4.367486666666666
FALSE_EASTING = 150000.013
FALSE_NORTHING = 5400088.438


def _e2(f):
    return 2 * f - f * f


def _lcc_constants():
    e = math.sqrt(_e2(INTL_F))
    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e * e * math.sin(phi) ** 2)
    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)
    p1, p2 = math.radians(LAT_1), math.radians(LAT_2)
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    Fc = m(p1) / (n * t(p1) ** n)
    return e, n, Fc


def _to_lambert(lon: Column, lat: Column) -> Column:
    e2w = _e2(WGS84_F)
    phi, lam = F.radians(lat), F.radians(lon)
    nu = F.lit(WGS84_A) / F.sqrt(1 - e2w * F.pow(F.sin(phi), 2))
    X = nu * F.cos(phi) * F.cos(lam)
    Y = nu * F.cos(phi) * F.sin(lam)
    Z = nu * (1 - e2w) * F.sin(phi)
    tx, ty, tz, rx, ry, rz, s = TO_WGS84
    sec = math.pi / (180 * 3600)
    rx, ry, rz, s = rx * sec, ry * sec, rz * sec, s * 1e-6
    # inverse position-vector shift: X_bd = (X - T) / (1 + s) rotated by -R
    x0, y0, z0 = X - tx, Y - ty, Z - tz
    k = 1 / (1 + s)
    Xb = k * (x0 + rz * y0 - ry * z0)
    Yb = k * (-rz * x0 + y0 + rx * z0)
    Zb = k * (ry * x0 - rx * y0 + z0)
    a, f = INTL_A, INTL_F
    b = a * (1 - f)
    e2 = _e2(f)
    ep2 = (a * a - b * b) / (b * b)
    p = F.sqrt(Xb * Xb + Yb * Yb)
    th = F.atan2(Zb * a, p * b)
    phib = F.atan2(Zb + ep2 * b * F.pow(F.sin(th), 3), p - e2 * a * F.pow(F.cos(th), 3))
    lamb = F.atan2(Yb, Xb)
    e, n, Fc = _lcc_constants()
    es = e * F.sin(phib)
    t = F.tan(F.lit(math.pi / 4) - phib / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
    r = F.lit(a * Fc) * F.pow(t, F.lit(n))
    theta = F.lit(n) * (lamb - F.lit(math.radians(LON_0)))
    r_f = 0.0  # the false origin lies at the pole
    return F.struct((F.lit(FALSE_EASTING) + r * F.sin(theta)).alias("x"),
                    (F.lit(FALSE_NORTHING + r_f) - r * F.cos(theta)).alias("y"))


def lambert72(v: Column) -> Column:
    return _to_lambert(v.x, v.y)


def reproject(decoded: DataFrame) -> DataFrame:
    """Every vertex of decoded shapes converted to Lambert 72; structure and nulls kept."""
    parts = F.transform(F.col("parts"), lambda part: F.transform(part, lambda ring: F.transform(ring, lambda_v)))
    return decoded.select("WS_OIDN", "kind", parts.alias("parts"))


def lambda_v(v):
    return lambert72(v)
