"""Numeric parsing and the scalar maths of the detectors, as Column expressions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
# Text such as 'Infinity', 'NaN', '1d' or 'abc' does not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# The least value that rounds to infinity as a FLOAT.
FLOAT_LIMIT = 3.4028235677973366e38


def finite_or_null(c: Column) -> Column:
    """A double value, with NaN and +/-infinity turned into null."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(c: Column, limit: float = float("inf")) -> Column:
    """Text to a double smaller than ``limit`` either way, or null when the cell
    is not a plain decimal number (``DECIMAL_PATTERN``). NaN counts as larger
    than any limit.

    Edge spaces are ignored.  ``try_cast`` also accepts the spellings
    ``Infinity`` and ``NaN``, type suffixes (``1d``, ``2f``) and hex floats
    (``0x1p3``); the finiteness check and the letter check reject exactly
    those, which is cheaper per cell than matching the full pattern."""
    text = F.trim(c)
    value = text.try_cast("double")
    return F.when(~F.lower(text).rlike("[dfx]") & (F.abs(value) < limit), value)


EDGE_CHARACTERS = "".join(map(chr, range(33)))  # what a cast from text ignores around a number


def parse_numbers(texts: pa.Array, limit: float = float("inf")) -> pa.Array:
    """``parse_number`` for an Arrow batch of texts. Every distinct text is parsed once."""
    coded = texts.dictionary_encode()
    trimmed = pc.ascii_trim(coded.dictionary, characters=EDGE_CHARACTERS)
    plain = pc.if_else(pc.match_substring_regex(trimmed, DECIMAL_PATTERN), trimmed, None)
    values = pc.cast(pc.ascii_ltrim(plain, characters="+"), pa.float64())
    return pc.if_else(pc.less(pc.abs(values), limit), values, None).take(coded.indices)


def number_table(columns: list[pa.Array], limit: float = float("inf")) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in columns of texts, one row for each text's place, and where they are missing."""
    parsed = [parse_numbers(texts, limit) for texts in columns]
    missing = np.stack([p.is_null().to_numpy(zero_copy_only=False) for p in parsed], axis=1)
    return np.stack([p.fill_null(0).to_numpy() for p in parsed], axis=1), missing


def sigmoid(s: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-s))


def softplus(s: Column) -> Column:
    """ln(1 + e^s), computed without overflow."""
    return F.greatest(s, F.lit(0.0)) + F.log1p(F.exp(-F.abs(s)))


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))
