"""Cheapest edits that give turn sequences a legal order, by dynamic programming over a grammar.

A conversation is a string of row symbols. Legal results are empty, or an optional system turn
and then user and assistant turns in pairs. Re-Pair replaces the most frequent pair of symbols
by a new one again and again, so that what many conversations share becomes one rule. Each
rule has one min-plus matrix: the least cost to get from one state of the result to another over
the rows it stands for. It is the product of the matrices of the rule's two parts, found once
for all conversations that use it.

Edits are written K (keep), R (change the role), D (delete) and I (insert an empty turn); of
equally cheap ones the first in ASCII order counts. Two different edits of the same rows from
one state never start with each other, because insertions stand before the row they precede. So
their order is decided within the parts, and matrices hold ranks instead of texts. A matrix
cell keeps the state between its parts; following these states spells the edits out.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
IMPOSSIBLE = 1 << 50
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TAILS = ("", "II", "I", "")  # insertions that end a legal result, by state
DELETED = "x"
SYMBOLS = "suaoSUAOx"  # system, user, assistant, other; the same without a final stop; to be deleted
LEAST_USES = 8


def next_turn(state: int) -> int:
    """The state after a user or assistant turn, whichever may follow."""
    return ASSISTANT if state == USER else USER


class Edits:
    """Least costs, ranks and edits between all pairs of states over some rows."""

    def __init__(self, costs: list[list[int]], ranks: list[list[int]]):
        self.costs, self.ranks = costs, ranks
        self.keys = [[4 * c + r for c, r in zip(*rows)] for rows in zip(costs, ranks)]

    def spell(self, start: int, end: int) -> str:
        raise NotImplementedError


class RowEdits(Edits):
    """All ways to edit one row, with insertions in front of it."""

    def __init__(self, symbol: str):
        best = [[(IMPOSSIBLE, "")] * 4 for _ in STATES]
        for start in STATES:
            state = start
            for inserted in range(3):
                for edit, end in self._edits(symbol, state):
                    cost = inserted * COSTS["I"] + COSTS[edit] + (symbol.isupper() and edit != "D")
                    best[start][end] = min(best[start][end], (cost, "I" * inserted + edit))
                state = next_turn(state)
        self.texts = [[text for _, text in row] for row in best]
        super().__init__([[cost for cost, _ in row] for row in best], [_ranks(row) for row in self.texts])

    @staticmethod
    def _edits(symbol: str, state: int) -> list[tuple[str, int]]:
        edits = [("D", state)]
        if symbol != DELETED:
            edits.append(("R", next_turn(state)))
            kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
            if kept == next_turn(state) or (kept == SYSTEM and state == START):
                edits.append(("K", kept))
        return edits

    def spell(self, start: int, end: int) -> str:
        return self.texts[start][end]


class JoinedEdits(Edits):
    """Edits of two runs of rows, one after the other: their min-plus product."""

    def __init__(self, left: Edits, right: Edits):
        self.left, self.right, self.known = left, right, {}
        costs, ranks, self.between = [], [], []
        for keys, order in zip(left.keys, left.ranks):
            found = [min((keys[k] + 4 * right.costs[k][end], k) for k in STATES) for end in STATES]
            costs.append([key >> 2 for key, _ in found])
            self.between.append([k for _, k in found])
            ranks.append(_ranks([(order[k], right.ranks[k][end]) for end, (_, k) in enumerate(found)]))
        super().__init__(costs, ranks)

    def spell(self, start: int, end: int) -> str:
        if (start, end) not in self.known:
            k = self.between[start][end]
            self.known[start, end] = self.left.spell(start, k) + self.right.spell(k, end)
        return self.known[start, end]


class NoEdits(Edits):
    """Nothing to edit: every state stays as it is."""

    def __init__(self):
        super().__init__([[0 if i == j else IMPOSSIBLE for j in STATES] for i in STATES], [[0] * 4 for _ in STATES])

    def spell(self, start: int, end: int) -> str:
        return ""


def _ranks(values: list) -> list[int]:
    order = sorted(values)
    return [order.index(value) for value in values]


class Grammar:
    """Re-Pair rules shared by many sequences of row symbols.

    ``least_uses`` is how often a pair must occur to become a rule."""

    def __init__(self, sequences: list[str], least_uses: int = LEAST_USES):
        distinct = sorted(set(sequences))
        self.place = {text: i for i, text in enumerate(distinct)}
        self.pairs: list[tuple[int, int]] = []
        codes = np.concatenate([[*map(SYMBOLS.index, text), -1] for text in distinct]).astype(np.int64) if distinct else np.zeros(0, np.int64)
        while len(codes) > 1:
            known = len(SYMBOLS) + len(self.pairs)
            pairs = np.where((codes[:-1] >= 0) & (codes[1:] >= 0), codes[:-1] * known + codes[1:], -1)
            found, uses = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(uses) or uses.max() < least_uses:
                break
            pair = found[uses.argmax()]
            at = np.flatnonzero(pairs == pair)
            if pair // known == pair % known:  # of overlapping pairs in a run of one symbol, every other counts
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
                at = at[(at - run) % 2 == 0]
            self.pairs.append((int(pair // known), int(pair % known)))
            codes[at] = known
            codes = np.delete(codes, at + 1)
        self.short = [part[part >= 0].tolist() for part in np.split(codes, np.flatnonzero(codes < 0) + 1)]

    @cached_property
    def rules(self) -> list[Edits]:
        """The edits of all symbols, from single rows up."""
        rules: list[Edits] = [RowEdits(symbol) for symbol in SYMBOLS]
        for left, right in self.pairs:
            rules.append(JoinedEdits(rules[left], rules[right]))
        return rules

    @cached_property
    def _found(self) -> dict[int, Edits]:
        return {}

    def edits(self, sequence: str) -> Edits:
        """The edits of one of the sequences that the grammar was made from."""
        at = self.place[sequence]
        if at not in self._found:
            parts = [self.rules[symbol] for symbol in self.short[at]] or [NoEdits()]
            while len(parts) > 1:
                parts = [JoinedEdits(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            self._found[at] = parts[0]
        return self._found[at]


def cheapest_end(costs: list[int], ranks: list[int]) -> tuple[int, int]:
    """Cost and last state of the cheapest legal result, given each state's cost and rank."""
    cost, _, state = min((costs[s] + len(TAILS[s]) * COSTS["I"], ranks[s], s) for s in STATES)
    return cost, state


def apply_edits(edits: str, rows: list[dict], state: int = START) -> list[dict]:
    """The repaired (role, text) turns after spelled-out ``edits`` of ``rows``."""
    kept, source = [], iter(rows)
    for edit in edits:
        row = next(source) if edit != "I" else {"text": ""}
        if edit == "D":
            continue
        if edit == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[row["role"][0]]
            kept.append(row)
        else:
            state = next_turn(state)
            kept.append({"role": "user" if state == USER else "assistant", "text": row["text"]})
    return kept
