"""Element-wise transforms of frame pixel arrays, per sensor.

Stored units: ``vil`` 0..255 (255 marks missing data), ``vis`` reflectance x
1e-4, ``ir069`` / ``ir107`` brightness temperature x 1e-2 degrees C. All
transforms are ``transform`` lambdas evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

# Linear decoding factors of the satellite sensors (stored integer -> physical unit).
LINEAR_DECODE = {"vis": 1e-4, "ir069": 1e-2, "ir107": 1e-2}

# Per-sensor (scale, offset) used to normalize model inputs: z = (x - offset) * scale.
NORMALIZE_PARAMS = {"vil": (0.02, 30.0), "vis": (0.0002, 0.0),
                    "ir069": (0.001, -4500.0), "ir107": (0.001, -1000.0)}

# Radar standardization constants used by the forecast models: z = (x - mean) / scale.
VIL_MEAN = 33.44
VIL_SCALE = 47.54

# Radar display levels (stored units); bands are half-open between them.
VIL_LEVELS = [0, 16, 31, 59, 74, 100, 133, 160, 181, 219, 255]

# Display ranges (stored units) of the sensors that have one.
DISPLAY_RANGES = {"vis": (0.0, 10000.0), "ir069": (-8000.0, -1000.0), "ir107": (-7000.0, 2000.0)}

VIL_MISSING = 255


def _by_sensor(img_type: Column, branches: Mapping[str, Column]) -> Column:
    out = None
    for name, value in branches.items():
        out = F.when(img_type == name, value) if out is None else out.when(img_type == name, value)
    return out


def vil_to_kg_m2(x: Column) -> Column:
    """Radar code to vertically integrated liquid in kg/m2 (piecewise)."""
    v = x.cast("double")
    return (F.when(v <= 5, F.lit(0.0))
             .when(v <= 18, (v - 2) / 90.66)
             .otherwise(F.exp((v - 83.9) / 38.9)))


def _times(factor: float):
    return lambda x: x.cast("double") * factor


def _shift_scale(offset: float, scale: float):
    return lambda x: (x.cast("double") - offset) * scale


def _unscale_shift(scale: float, offset: float):
    return lambda v: v / scale + offset


def _clamped_range(lo: float, hi: float):
    return lambda x: F.least(F.greatest((x.cast("double") - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0))


def decode_physical(pixels: Column, img_type: Column) -> Column:
    """Stored values to physical units: linear for vis and ir, piecewise for vil."""
    branches = {t: F.transform(pixels, _times(f)) for t, f in LINEAR_DECODE.items()}
    branches["vil"] = F.transform(pixels, vil_to_kg_m2)
    return _by_sensor(img_type, branches)


def check_scales(params: Mapping[str, tuple[float, float]]) -> None:
    """Reject a zero scale before any job runs (the transform must be reversible)."""
    bad = [t for t, (scale, _) in params.items() if scale == 0]
    if bad:
        raise ValueError(f"zero scale for {bad}; normalization would not be reversible")


def normalize(pixels: Column, img_type: Column,
              params: Mapping[str, tuple[float, float]] = NORMALIZE_PARAMS) -> Column:
    """``(x - offset) * scale`` with the sensor's parameters."""
    check_scales(params)
    return _by_sensor(img_type, {t: F.transform(pixels, _shift_scale(o, s))
                                 for t, (s, o) in params.items()})


def unnormalize(z: Column, img_type: Column,
                params: Mapping[str, tuple[float, float]] = NORMALIZE_PARAMS) -> Column:
    """Inverse of ``normalize``: ``z / scale + offset``."""
    check_scales(params)
    return _by_sensor(img_type, {t: F.transform(z, _unscale_shift(s, o))
                                 for t, (s, o) in params.items()})


def standardize(pixels: Column, mean: float = VIL_MEAN, scale: float = VIL_SCALE) -> Column:
    """``(x - mean) / scale`` as single precision."""
    return F.transform(pixels, lambda x: ((x.cast("double") - mean) / scale).cast("float"))


def band_of(v: Column, levels: list[int] = VIL_LEVELS) -> Column:
    """Display band: -1 under the first level, len-1 at or over the last, else
    the number of levels <= v, minus one (bands are half-open)."""
    lv = F.array(*[F.lit(x) for x in levels])
    inside = F.size(F.filter(lv, lambda level: level <= v)) - 1
    return (F.when(v < levels[0], F.lit(-1))
             .when(v >= levels[-1], F.lit(len(levels) - 1))
             .otherwise(inside)).cast("int")


def display_scale(pixels: Column, img_type: Column,
                  ranges: Mapping[str, tuple[float, float]] = DISPLAY_RANGES) -> Column:
    """Map values onto 0..1 by the sensor's display range (clamped); vil unchanged."""
    branches = {t: F.transform(pixels, _clamped_range(lo, hi)) for t, (lo, hi) in ranges.items()}
    branches["vil"] = F.transform(pixels, lambda x: x.cast("double"))
    return _by_sensor(img_type, branches)
