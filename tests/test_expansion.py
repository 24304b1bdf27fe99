"""Hidden candidates and the refit with them, on a table made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from sitelens.plans import suitability
from sitelens.session import ensure_checkpoint_dir


def test_a_district_without_personas_is_an_error(spark):
    columns = ", ".join(f"share_c{i} double" for i in range(5)) + ", district string, dominant_persona string, dominant_borough string, score double, decile int"
    good = (0.5, 0.5, 0.0, 0.0, 0.0, "d1", "C0", "x", 0.4, 3)
    assert suitability.checked_mix(spark.createDataFrame([good], columns)).count() == 1
    for bad in ((None,) * 5 + ("d2", None, "x", 0.4, 3), (0.5, 0.4, 0.0, 0.0, 0.0, *good[5:]), (*good[:7], None, 0.4, 3)):
        with pytest.raises(suitability.InvariantViolation):
            suitability.checked_mix(spark.createDataFrame([good, bad], columns))
