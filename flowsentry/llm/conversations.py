"""Find and repair faults in the turn structure of conversations.

Rows are dealt over the tasks in order of conversation and turn, so a task has whole
conversations, except for those at its ends and very long ones. Whole ones are repaired at
once. The others stay in parts of bounded size: repeated rows are looked up across the parts,
every part gets the matrix of its cheapest edits, the small matrices of a conversation are
chained, and each part is then repaired by itself. One conversation may so hold any share
of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.edit_grammar import IMPOSSIBLE, START, STATES, TAILS, Grammar, apply_edits, cheapest_end
from flowsentry.llm.storage import written

SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
PART_ROWS = 4096
PART_CHARS = 16 << 20
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
#: What a part of a conversation tells about itself: turn numbers, role initials at its ends, row codes.
PART = [("low", T.LongType()), ("high", T.LongType()), ("numbers", T.LongType()), ("first", T.StringType()),
        ("last", T.StringType()), ("illegal", T.LongType()), ("codes", T.StringType())]


def repair(rows: DataFrame, id_column: str = "conv_id", part_rows: int = PART_ROWS) -> DataFrame:
    """Repaired conversations: (id, part, parts, gaps, blank, duplicate, truncated, illegal, cost, audit, turns).

    ``rows`` needs the columns turn, role and text. Turns are taken in order of their number, nulls
    first, then of role and text. A conversation has one result row, or several ``parts`` if it is long:
    ``audit`` and ``turns`` (role, text) are then those of the part, all numbers those of the conversation.

    Faults: ``gaps`` missing turn numbers; ``blank`` texts; ``duplicate`` rows, whose role and text came
    before; ``truncated`` texts that do not end in a full stop, exclamation or question mark; a row counts
    for its first fault only. ``illegal`` counts neighbours out of turn. ``audit`` lists the cheapest edits
    (see ``edit_grammar``) and ``cost`` what they cost. Null roles and texts count as one space; null ids are one
    conversation; rows delivered twice are duplicates; other columns are not read."""
    parts = written(_parts(rows, id_column, part_rows), "conversations")
    whole = parts.where(~F.col("open")).select(id_column, F.lit(0).cast("bigint").alias("part"), F.lit(1).cast("bigint").alias("parts"),
                                               *COUNTS, "audit", "turns")
    return whole.unionByName(_repair_parts(parts.where("open"), id_column))


def digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256): one row for each
    conversation, with the SHA-256 of its repaired turns as lines of ``role:text``."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    whole = repaired.where("parts = 1").select(id_column, *COUNTS, "audit",
                                               F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, digest, empty = [], hashlib.sha256(), True
        for batch in batches:
            for row in batch.to_pylist():
                text = row.pop("text")
                audit.append(row["audit"])
                if text is not None:
                    digest.update((text if empty else "\n" + text).encode())
                    empty = False
                if row.pop("part") == row.pop("parts") - 1:
                    row |= {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
                    yield pa.RecordBatch.from_pylist([row], schema=pa.schema([*list(batch.schema)[:-3], ("repaired_sha256", pa.string())]))
                    audit, digest, empty = [], hashlib.sha256(), True

    text = F.when(F.size("turns") > 0, F.array_join(lines, "\n"))  # null: no turn, and no line break for it
    long = (repaired.where("parts > 1").select(id_column, *COUNTS, "audit", text.alias("text"), "part", "parts")
            .repartition(id_column).sortWithinPartitions(id_column, "part"))
    return whole.unionByName(long.select(id_column, *COUNTS, "audit", "part", "parts", "text").mapInArrow(join, whole.schema))


def _parts(rows: DataFrame, id_column: str, part_rows: int) -> DataFrame:
    """Conversations or parts of them; whole ones are repaired, ``open`` ones may go on elsewhere."""
    plain = rows.select(F.col(id_column), F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    # a short start of the text is enough to deal rows out, and keeps the sampled bounds small
    dealt = plain.repartitionByRange(F.col(id_column), F.col("turn"), F.substring("role", 1, 32), F.substring("text", 1, 32))
    ordered = dealt.sortWithinPartitions(id_column, "turn", "role", "text")
    fields = [rows.schema[id_column], T.StructField("place", T.LongType()), T.StructField("open", T.BooleanType()),
              *(T.StructField(name, kind) for name, kind in PART),
              *(T.StructField(name, T.LongType()) for name in COUNTS if name != "illegal"), T.StructField("audit", T.StringType()),
              T.StructField("digests", T.ArrayType(T.BinaryType())), T.StructField("turns", T.ArrayType(TURN))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, place, schema = [], TaskContext.get().partitionId() << 32, None
        current, held, goes_on = None, [], True  # the first conversation may have begun in another task
        chars = 0
        for batch in batches:
            schema = schema or _arrow_schema(fields, batch.schema.field(0).type)
            for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                new = held and key != current
                if new or len(held) == part_rows or chars > PART_CHARS:
                    done.append(_describe(current, held, place + len(done), goes_on or not new))
                    goes_on, held, chars = not new, [], 0
                current = key
                held.append(row)
                chars += len(row[2])
            if done:
                yield pa.RecordBatch.from_pylist(_repaired(done), schema=schema)
                place, done = place + len(done), []
        if held:
            yield pa.RecordBatch.from_pylist([_describe(current, held, place, True)], schema=schema)

    def _describe(key, held: list, place: int, is_open: bool) -> dict:
        return {id_column: key, "place": place, "open": is_open, **describe(held, is_open)}

    return ordered.mapInArrow(cut, T.StructType(fields))


def _arrow_schema(fields: list[T.StructField], id_type: pa.DataType) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<binary>": pa.list_(pa.binary()),
             f"array<{TURN.simpleString()}>": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
    return pa.schema([(fields[0].name, id_type), *((f.name, kinds[f.dataType.simpleString()]) for f in fields[1:])])


def describe(rows: list[list], with_digests: bool) -> dict:
    """Faults of (turn, role, text) rows in order. ``codes`` has a letter for each row: b blank, d duplicate,
    else its role initial (o: other), as a capital if the text is truncated."""
    codes, seen, found = [], set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        code = "b" if not end else "d" if (role, text) in seen else role[:1] if role[:1] in ("s", "u", "a") else "o"
        found.append(None if code in "bd" or not with_digests else hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest())
        seen.add((role, text))
        codes.append(code if code in "bd" or end in ".!?" else code.upper())
    turns = sorted({turn for turn, _, _ in rows if turn is not None})
    initials = [role[:1] for _, role, _ in rows]
    return {"low": turns[0] if turns else None, "high": turns[-1] if turns else None, "numbers": len(turns),
            "first": initials[0], "last": initials[-1], "illegal": sum(a + b not in LEGAL for a, b in pairwise(initials)),
            "codes": "".join(codes), "digests": found if with_digests else None,
            "turns": [{"role": role, "text": text} for _, role, text in rows]}


def _counts(codes: str) -> dict:
    return {"blank": codes.count("b"), "duplicate": codes.count("d"), "truncated": sum(map(str.isupper, codes))}


def _symbols(codes: str) -> str:
    return codes.replace("b", "x").replace("d", "x")


def _repaired(parts: list[dict]) -> list[dict]:
    whole = [part for part in parts if not part["open"]]
    grammar = Grammar([_symbols(part["codes"]) for part in whole])
    for part in whole:
        edits = grammar.edits(_symbols(part["codes"]))
        cost, end = cheapest_end(edits.costs[START], edits.ranks[START])
        audit = edits.spell(START, end) + TAILS[end]
        part |= _counts(part["codes"]) | {"gaps": _gaps(part["low"], part["high"], part["numbers"]), "cost": cost, "audit": audit,
                                          "turns": apply_edits(audit, part["turns"])}
    return parts


def _gaps(low, high, numbers: int) -> int:
    return int(high - low + 1 - numbers) if numbers else 0


def _repair_parts(parts: DataFrame, id_column: str) -> DataFrame:
    """Repair conversations that several tasks hold, part by part."""
    rows = parts.select(id_column, "place", F.posexplode("digests").alias("row", "digest")).where("digest is not null")
    earlier = F.min("place").over(Window.partitionBy(id_column, "digest"))
    again = rows.withColumn("earlier", earlier).where("place > earlier").groupBy("place").agg(F.collect_list("row").alias("again"))
    found = parts.select("place", "codes").join(again, "place", "left").mapInArrow(
        _matrices, "place bigint, blank bigint, duplicate bigint, truncated bigint, costs array<bigint>, ranks array<bigint>, audits array<string>")
    found = written(found, "edits")
    numbers = parts.select(id_column, "place", "low", "high", "numbers", "first", "last", "illegal")
    chained = numbers.join(found.drop("audits"), "place").groupBy(id_column).applyInPandas(
        _chain, ", ".join(["place bigint, part bigint, parts bigint, start int, end int, tail string", *(f"{c} bigint" for c in COUNTS)]))
    chosen = chained.join(found.select("place", "audits"), "place").select(
        "place", "part", "parts", "start", *COUNTS,
        F.concat(F.element_at("audits", F.col("start") * 4 + F.col("end") + 1), "tail").alias("audit"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [apply_edits(*x) for x in zip(*(batch.column(name).to_pylist() for name in ("audit", "turns", "start")))]
            kept = [name for name in batch.schema.names if name not in ("turns", "start")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(turns, batch.schema.field("turns").type)],
                                             [*kept, "turns"])

    joined = parts.select(id_column, "place", "turns").join(chosen, "place").select(
        id_column, "part", "parts", *COUNTS, "audit", "turns", "start")
    return joined.mapInArrow(edit, joined.drop("start").schema)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fault counts of parts, and cost, rank and spelling of the cheapest edits between all states."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            codes = list(row["codes"])
            for at in row["again"] or []:
                codes[at] = "d"
            row["codes"] = "".join(codes)
        grammar, found = Grammar([_symbols(row["codes"]) for row in rows]), []
        for row in rows:
            edits = grammar.edits(_symbols(row["codes"]))
            found.append({"place": row["place"], **_counts(row["codes"]), "costs": sum(edits.costs, []), "ranks": sum(edits.ranks, []),
                          "audits": [edits.spell(i, j) if edits.costs[i][j] < IMPOSSIBLE else None for i in STATES for j in STATES]})
        yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
            [("place", pa.int64()), *((name, pa.int64()) for name in ("blank", "duplicate", "truncated")),
             ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))]))


def _chain(parts: pd.DataFrame) -> pd.DataFrame:
    """Choose the states between the parts of one conversation; one small row comes in for each part."""
    parts = parts.sort_values("place", ignore_index=True)
    costs, ranks, came_from = [0, IMPOSSIBLE, IMPOSSIBLE, IMPOSSIBLE], [0] * 4, []
    for step, order in zip(parts["costs"], parts["ranks"]):
        best = [min((costs[k] + int(step[4 * k + end]), ranks[k], k) for k in STATES) for end in STATES]
        keys = [(rank, int(order[4 * k + end])) for end, (_, rank, k) in enumerate(best)]
        costs, ranks = [min(cost, IMPOSSIBLE) for cost, _, _ in best], [sorted(keys).index(key) for key in keys]
        came_from.append([k for _, _, k in best])
    cost, state = cheapest_end(costs, ranks)
    parts["tail"] = [""] * (len(parts) - 1) + [TAILS[state]]
    path = [state]
    for states in reversed(came_from):
        path.append(states[path[-1]])
    path.reverse()
    parts["start"], parts["end"] = path[:-1], path[1:]
    known = parts.dropna(subset=["low"])
    same = int((known["low"].iloc[1:].to_numpy() == known["high"].iloc[:-1].to_numpy()).sum())
    seams = sum(a + b not in LEGAL for a, b in zip(parts["last"].iloc[:-1], parts["first"].iloc[1:]))
    totals = {"gaps": _gaps(known["low"].min(), known["high"].max(), int(known["numbers"].sum()) - same), "cost": cost,
              "illegal": int(parts["illegal"].sum()) + seams, **{c: int(parts[c].sum()) for c in ("blank", "duplicate", "truncated")}}
    return parts.assign(part=range(len(parts)), parts=len(parts), **totals)[
        ["place", "part", "parts", "start", "end", "tail", *COUNTS]]
