"""Synthetic data for a small sensor fleet, with learnable peaks and realistic data quality issues."""

import math
import random

from tests.support import minute

# A production model with no trees, which predicts 10 for any input.
VERSIONS = [(4, "model", ["production"], minute(0), None, None, None, 1.5, 10.0)]


def make_stored_rows() -> list[tuple]:
    """Generate 40 days of rows for three sensors. The label is a noisy multiple of the flux features' shared level."""
    rng, rows = random.Random(1), []
    for i in range(1200):
        level = rng.lognormvariate(0.5, 1.3)
        flux, label, *other_features = (
            level * rng.lognormvariate(0, 0.3) for _ in range(11)
        )
        label = {0: math.nan, 1: math.inf, 2: -1.0, 3: 0.0}.get(i % 97, 4 * label)
        flux = {0: math.nan, 1: -math.inf, 2: -0.5}.get(i % 53, flux)
        row = (i % 3, minute(48.01 * i), flux, label, *other_features, i % 5)
        rows += [row] * (3 if i % 31 == 0 else 1)
    return rows


def make_archive_records() -> list[tuple]:
    """Generate records for 60 sensors that start a day apart.

    Each sensor reports every five minutes, for just long enough to produce a few complete feature rows.
    """
    rng, rows = random.Random(2), []
    for sensor_id in range(60):
        level = rng.lognormvariate(-13, 1.3)
        for i, offset in enumerate(range(0, 2901, 5)):
            flux, flag = {7: (math.nan, 0.0), 19: (None, None), 31: (0.05, 2.0)}.get(
                i % 41, (level, 0.0)
            )
            time = minute(1440 * sensor_id + offset + 0.25)
            rows += [
                (sensor_id, time, flux and flux * rng.uniform(0.5, 2), flag, 0.0)
            ] * (1 + (i % 50 == 0))
    return [(record_id, *row) for record_id, row in enumerate(rows)]
