"""A row function that computes the dataset's two attribute columns from the force curve."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CURVE_ATTRIBUTES = "attr0 double, attr1 double"


def curve_attributes(row: pd.Series) -> dict[str, float]:
    """Return the curve's mean force in newtons (excluding null samples) and duration in seconds (including them)."""
    samples = row["samples"] or []
    rate = row["sample_rate_hz"]
    forces = [sample for sample in samples if sample is not None]
    if not forces:
        raise ValueError("the curve has no sample")
    if rate is None or rate <= 0:
        raise ValueError(f"the sample rate is {rate}")
    return {"attr0": sum(forces) / len(forces), "attr1": len(samples) / rate}
