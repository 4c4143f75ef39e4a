"""Flow exports: the current export and the older one, bound by column name.

The older export stores the same columns in another order, so the two are
always combined by name (``unionByName``), never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry.schema import column_name
from flowsentry.session import materialize
from flowsentry.sources.params import collect_bounded
from flowsentry.sources.tables import read_table

MAX_LAYOUTS = 10_000  # different header lines
FLOW_EXPORT_TABLES = ("flow_records", "flows_legacy")


def merge_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union-all by column name; a column absent from one input is null there."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged


def read_flow_exports(spark: SparkSession, data_dir: str,
                      tables: tuple[str, ...] = FLOW_EXPORT_TABLES) -> DataFrame:
    """Every row of every flow export table, as stored (text cells)."""
    return merge_by_name([read_table(spark, data_dir, t) for t in tables])


def normalize_headers(names: list[str]) -> list[str]:
    """Header names without edge whitespace; a repeated name gets ``.1``, ``.2``..."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for raw in names:
        name = raw.strip()
        if name in seen:
            seen[name] += 1
            name = f"{name}.{seen[name]}"
        else:
            seen[name] = 0
        out.append(name)
    return out


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in every file, to text lines read with their file and block offset.

    A task reads a block's lines one after the other, so a row's running id tells its place in the
    block. The blocks' line counts, summed up, give the number that each block starts with. Only
    one row for each block is shuffled, and one large file is numbered by many tasks."""
    blocks = lines.groupBy("source_file", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("source_file").orderBy("_block")) - F.col("_n")
    starts = materialize(blocks.select("source_file", "_block", "_first", before.alias("_before")))
    place = F.col("_before") + F.col("_seq") - F.col("_first") + 1
    return lines.join(starts, ["source_file", "_block"]).withColumn("line_no", place.cast("bigint")).drop("_first", "_before")


def read_csv_exports(spark: SparkSession, root: str, label: str = "Label") -> DataFrame:
    """Every ``.csv`` file (any case) under ``root`` as raw text cells.

    Each row keeps ``source_file`` and its exact ``line_no`` (the header is line
    1); cells are split at commas (flow exports carry no quoted fields).
    Each file is bound by its own header, stripped and with repeated names
    suffixed, so files whose columns come in different orders line up by
    name.  Columns are stored under their normalised column names
    (``column_name``); the label column becomes ``label``.  Fails when no
    file is found or a file lacks the label column."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]")
             .text(root)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq"), F.regexp_replace("value", "\r$", "").alias("_line")))
    numbered = number_lines(lines)
    headers = materialize(numbered.filter(F.col("line_no") == 1).select("source_file", F.col("_line").alias("_header")))
    layouts = {r["_header"]: normalize_headers(r["_header"].split(","))
               for r in collect_bounded(headers.select("_header").distinct(), MAX_LAYOUTS)}
    if not layouts:
        raise FileNotFoundError(f"no CSV files under {root}")
    for header, names in layouts.items():
        if label not in names:
            raise ValueError(f"a file with the header {header!r} has no {label} column")
    stored = {header: ["label" if n == label else column_name(n) for n in names] for header, names in layouts.items()}
    columns = list(dict.fromkeys(name for names in stored.values() for name in names))
    places = spark.createDataFrame([(header, [names.index(c) if c in names else None for c in columns]) for header, names in stored.items()],
                                   "_header STRING, _places ARRAY<INT>")
    bound = numbered.filter(F.col("line_no") > 1).join(materialize(headers.join(places, "_header").drop("_header")), "source_file")
    cells = F.split("_line", ",", -1)
    return bound.select("source_file", "line_no", "_places", cells.alias("_cells")).select(
        "source_file", "line_no", *[F.get("_cells", F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(columns)])
