"""Column types of text tables, found from every cell in one pass.

A cell's type is the narrowest that holds it; a column's type is the widest among its
cells. Every task counts the cells of its rows column by column in Arrow batches, so only a
few counts per column are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.numeric import EDGE_CHARACTERS, parse_number, parse_numbers
from flowsentry.sources.params import collect_bounded

INTEGER_RANGES = {"tinyint": 2 ** 7, "smallint": 2 ** 15, "int": 2 ** 31, "bigint": 2 ** 63}
NUMERIC_TYPES = (*INTEGER_RANGES, "double")
COUNTS = ("numbers", "infinite", "nan", "blank", "text")


def cell_widths(texts: pa.Array, numbers: np.ndarray) -> np.ndarray:
    """Place of the narrowest type of each number in ``NUMERIC_TYPES``."""
    need = np.where(numbers < 0, -numbers, numbers + 1)
    places = np.searchsorted(list(map(float, INTEGER_RANGES.values())), need)
    for i in np.flatnonzero(np.abs(numbers) == 2.0 ** 63):  # too near the end of BIGINT for a double to tell
        text = texts[i].as_py().strip(EDGE_CHARACTERS)
        if text.lstrip("+-").isdigit():
            places[i] = 3 if -2 ** 63 <= int(text) < 2 ** 63 else 4
    whole = pc.match_substring_regex(pc.ascii_trim(texts, characters=EDGE_CHARACTERS), "^[+-]?[0-9]+$")
    return np.where(whole.to_numpy(zero_copy_only=False), places, len(INTEGER_RANGES))


def count_kinds(texts: pa.Array) -> tuple[np.ndarray, int]:
    """The ``COUNTS`` of a batch of cells, and the greatest place of a number's type (-1 without numbers)."""
    coded = texts.dictionary_encode()
    distinct = coded.dictionary
    times = np.bincount(coded.indices.drop_null().to_numpy(), minlength=len(distinct))
    parsed = parse_numbers(distinct)
    known = parsed.is_valid()
    is_number = known.to_numpy(zero_copy_only=False)
    widths = cell_widths(distinct.filter(known), parsed.drop_null().to_numpy())
    rest, often = pc.utf8_lower(pc.utf8_trim_whitespace(distinct.filter(pc.invert(known)))), times[~is_number]
    infinite, nan, blank = (found.to_numpy(zero_copy_only=False) for found in (
        pc.match_substring_regex(rest, "^[+-]?inf(inity)?$"), pc.equal(rest, "nan"), pc.equal(rest, "")))
    counts = [times[is_number].sum(), often[infinite].sum(), often[nan].sum(), often[blank].sum() + texts.null_count,
              often[~(infinite | nan | blank)].sum()]
    return np.array(counts, dtype=np.int64), int(widths.max(initial=-1))


def cell_counts(df: DataFrame) -> DataFrame:
    """(position, column, the ``COUNTS``, width) of every column; ``width`` is the place of the type that
    holds all its finite numbers, null when it has none."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(f"c{i}") for i, c in enumerate(df.columns)])

    n_columns = len(df.columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, widths = np.zeros((n_columns, len(COUNTS)), dtype=np.int64), np.full(n_columns, -1)
        for batch in batches:
            for i, texts in enumerate(batch.columns):
                found, width = count_kinds(texts)
                counts[i] += found
                widths[i] = max(widths[i], width)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(widths), dtype=np.int32)), *map(pa.array, counts.T.copy()),
                                          pa.array(widths.astype(np.int32))], ["position", *COUNTS, "width"])

    schema = ", ".join(["position INT", *[f"{c} BIGINT" for c in COUNTS], "width INT"])
    found = text.mapInArrow(count, schema).groupBy("position").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("width").alias("width"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "position INT, column STRING")
    return names.join(found, "position", "left").fillna(0, list(COUNTS)) \
        .withColumn("width", F.when(F.col("width") >= 0, F.col("width")))


def column_types(df: DataFrame, max_text_share: float = 0.0) -> DataFrame:
    """(position, column, type, filled, unreadable) of every column.

    Null, blank and ``NaN`` cells are missing. ``filled`` counts the others, ``unreadable`` those that are
    no number. ``Infinity`` and ``-inf`` count as numbers, as a division by zero writes them. A column is
    numeric when the unreadable cells make up at most ``max_text_share`` of its filled cells; else it is
    a ``string``. A column without filled cells has the type ``void``."""
    filled = F.col("numbers") + F.col("infinite") + F.col("text")
    width = F.when(F.col("infinite") > 0, len(INTEGER_RANGES)).otherwise(F.col("width"))
    numeric = F.get(F.array(*[F.lit(t) for t in NUMERIC_TYPES]), width)
    kind = F.when(filled == 0, "void").when(width.isNull() | (F.col("text") > max_text_share * filled), "string").otherwise(numeric)
    return cell_counts(df).select("position", "column", kind.alias("type"), filled.alias("filled"), F.col("text").alias("unreadable"))


def number_types(df: DataFrame) -> DataFrame:
    """(column, type, numbers, missing, other) of every column.

    The type is the narrowest that holds all finite numbers of the column, whatever else it
    holds, and ``STRING`` without numbers. Null and blank cells are missing; ``Infinity``, ``NaN`` and
    other text are counted as ``other``."""
    numeric = F.get(F.array(*[F.lit(t.upper()) for t in NUMERIC_TYPES]), F.col("width"))
    return cell_counts(df).select("column", F.coalesce(numeric, F.lit("STRING")).alias("type"), "numbers", F.col("blank").alias("missing"),
                                  (F.col("infinite") + F.col("nan") + F.col("text")).alias("other"))


def select_numeric(df: DataFrame, types: DataFrame) -> DataFrame:
    """The numeric columns of ``df``, each cast to its type from ``column_types``; other cells become null.

    Fails when no column is numeric."""
    kept = [(r["column"], r["type"]) for r in collect_bounded(types.orderBy("position")) if r["type"] in NUMERIC_TYPES]
    if not kept:
        raise ValueError("no numeric column")
    return df.select(*[F.trim(F.col(f"`{c}`").cast("string")).try_cast(t).alias(c) if t != "double" else
                       parse_number(F.col(f"`{c}`").cast("string")).alias(c) for c, t in kept])
