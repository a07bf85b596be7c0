"""Request planning and the retry loop of the executor-side fetch."""

import pytest


def test_bad_ranges_are_rejected(spark):
    from daylake.functions.time import check_range
    with pytest.raises(ValueError):
        check_range("2024-03-02", "2024-03-01")
