"""Trained detectors: held-out quality, exact reload, loss history, and the
feedback stealth schedule."""

from __future__ import annotations

import math

import pytest
from flowsentry.plans import synthesis


def test_stealth_schedule():
    assert synthesis.next_stealth(0.35, 1.0) == 0.43
    assert synthesis.next_stealth(0.43, 1.0) == 0.51
    assert synthesis.next_stealth(0.35, 0.80) == 0.32
    assert synthesis.next_stealth(0.12, 0.1) == 0.10
    assert synthesis.next_stealth(1.19, 0.9) == 1.2
