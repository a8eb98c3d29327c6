"""Exercise labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace

# Labels the apps are expected to send. Endurance tests are mapped to the standard force test.
METER = "METER"
METER_ENDURANCE = "METER_ENDURANCE"
REP_COUNT = "REP_COUNT"
BALANCE = "BALANCE"
JUMP = "JUMP"
KNOWN_LABELS = (METER, METER_ENDURANCE, REP_COUNT, BALANCE, JUMP)


def clean_label(label: Column, old: str = METER_ENDURANCE, new: str = METER) -> Column:
    """Replace every literal, case-sensitive match of ``old`` with ``new`` in a single left-to-right pass."""
    return replace(label, lit(old), lit(new))
