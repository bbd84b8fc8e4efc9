"""Cheapest repair of conversations that lost, repeated or mislabelled turns.

A well-formed conversation has at most one system turn, then user and assistant
turns in alternation, and ends with the assistant.  The repair keeps, relabels
or deletes each turn and inserts missing ones, at the least total cost.

What a turn can cost depends only on its role and its fault, so a conversation
is a string of symbols, and equal neighbours form runs.  Going back from the
end, each run is crossed at once with powers of its transition matrix, in which
sums take the place of products and minima that of sums.  Going forward, the
choices are read off these costs.

The symbols and edits of a conversation are a letter a turn, like the audit in
the result.  Its texts are only ever streamed, so a conversation may be far larger
than a task's memory; just its digest has to be taken by one task, from start to end.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, RELABEL = "D", "I", "K", "R"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, RELABEL: 3}
TRUNCATED_COST = 3
SPACE = " \t\n\x0b\x0c\r"

# A symbol is a role's initial, or a dash for any other, times a fault.
ROLES, FAULTS = "sua-", ("none", "blank", "duplicate", "truncated")
SYMBOLS = "ABCDEFGHIJKLMNOP"
PART_TURNS = 1024  # turns whose symbols are put in order together

# States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WANTED = ("user", "user", "assistant", "user")
NEVER = 1 << 60

Costs = tuple[int, ...]


def _times(matrix: tuple[Costs, ...], costs: Costs) -> Costs:
    return tuple(min(step + cost for step, cost in zip(row, costs)) for row in matrix)


def _product(left: tuple[Costs, ...], right: tuple[Costs, ...]) -> tuple[Costs, ...]:
    columns = [_times(left, column) for column in zip(*right)]
    return tuple(zip(*columns))


def _inserted(state: int) -> int:
    return AFTER[state, WANTED[state][0]]


def _insertions() -> tuple[Costs, ...]:
    """Cost of getting from each state to each other by insertions alone."""
    rows = []
    for start in STATES:
        row, state, cost = [NEVER] * len(STATES), start, 0
        while row[state] > cost:
            row[state], state, cost = cost, _inserted(state), cost + COST[INSERT]
        rows.append(tuple(row))
    return tuple(rows)


INSERTIONS = _insertions()
AT_END = _times(INSERTIONS, (0, NEVER, NEVER, 0))


@lru_cache(maxsize=None)
def _choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn, each with its cost and the state after it."""
    number = SYMBOLS.index(symbol)
    role, fault = ROLES[number // 4], FAULTS[number % 4]
    found = [(DELETE, COST[DELETE], state)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED_COST if fault == "truncated" else 0
        if (state, role) in AFTER:
            found.append((KEEP, COST[KEEP] + more, AFTER[state, role]))
        found.append((RELABEL, COST[RELABEL] + more, _inserted(state)))
    return found


@lru_cache(maxsize=None)
def _power(symbol: str, bit: int) -> tuple[Costs, ...]:
    """Transition matrix of 2 ** ``bit`` turns with this symbol."""
    if bit:
        half = _power(symbol, bit - 1)
        return _product(half, half)
    turn = [[min([cost for _, cost, after in _choices(symbol, state) if after == target], default=NEVER)
             for target in STATES] for state in STATES]
    return _product(INSERTIONS, tuple(map(tuple, turn)))


def _before(symbol: str, turns: int, costs: Costs) -> Costs:
    """Costs to the end from before a run of equal turns, given those from after it."""
    for bit in range(turns.bit_length()):
        if turns >> bit & 1:
            costs = _times(_power(symbol, bit), costs)
    return costs


@lru_cache(maxsize=100_000)
def _edits(symbol: str, costs: Costs, state: int) -> tuple[str, int]:
    """Edits up to and including one turn, the first in the alphabet among the cheapest, and the state after them."""
    edits = ""
    while True:
        options = [(cost + costs[after], edit, after) for edit, cost, after in _choices(symbol, state)]
        options.append((COST[INSERT] + _before(symbol, 1, costs)[_inserted(state)], INSERT, _inserted(state)))
        _, edit, state = min(options)
        edits += edit
        if edit != INSERT:
            return edits, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the edits' initials in order."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    # Costs from after each run, less their minimum: few different ones exist, so each run remembers a number.
    known: dict[Costs, int] = {}
    after, total, costs = array("L"), 0, AT_END
    for symbol, turns in reversed(runs):
        after.append(known.setdefault(costs, len(known)))
        costs = _before(symbol, turns, costs)
        least = min(costs)
        total, costs = total + least, tuple(cost - least for cost in costs)
    by_number, state, audit = list(known), 0, []
    total += costs[0]
    for (symbol, turns), number in zip(runs, reversed(after)):
        for left in range(turns - 1, -1, -1):
            costs = _before(symbol, left, by_number[number])
            least = min(costs)
            edits, state = _edits(symbol, tuple(cost - least for cost in costs), state)
            audit.append(edits)
    while state not in (0, 3):
        state = _inserted(state)
        audit.append(INSERT)
    return total, "".join(audit)


_ROLE_OF = str.maketrans(SYMBOLS, "".join(role * 4 for role in ROLES))
REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _report(symbols: str) -> tuple:
    count = lambda fault: sum(symbols.count(symbol) for symbol in SYMBOLS[FAULTS.index(fault)::4])
    legal = len(re.findall("(?=su|ua|au)", symbols.translate(_ROLE_OF)))
    return (count("blank"), count("duplicate"), count("truncated"), max(len(symbols) - 1, 0) - legal,
            *cheapest_edits(symbols))


class RepairedText:
    """Digest of a repaired conversation, taken turn by turn."""

    def __init__(self, audit: str):
        self.edits, self.state, self.digest, self.joint = iter(audit), 0, hashlib.sha256(), ""

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{self.joint}{role}:{text}".encode())
        self.state, self.joint = AFTER[self.state, role[0]], "\n"

    def add(self, role: str, text: str) -> None:
        """Apply the next edit to a turn, after the insertions before it."""
        for edit in self.edits:
            if edit != INSERT:
                break
            self._write(WANTED[self.state], "")
        if edit != DELETE:
            self._write(role if edit == KEEP else WANTED[self.state], text)

    def finish(self) -> str:
        for _ in self.edits:
            self._write(WANTED[self.state], "")
        return self.digest.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations come one after another, each as its report and then its turns in order."""
    report = text = None
    for batch in batches:
        reports, digests = [], []
        for at, audit, role, words in zip(range(batch.num_rows), *(batch.column(name).to_pylist() for name in
                                                                  ("audit", "role", "text"))):
            if audit is None:
                text.add(role, words)
                continue
            if text:
                reports.append(report)
                digests.append(text.finish())
            report, text = batch.slice(at, 1).drop_columns(["role", "text"]), RepairedText(audit)
        if reports:
            done = pa.Table.from_batches(reports).combine_chunks().to_batches()[0]
            yield done.append_column("repaired_sha256", pa.array(digests))
    if text:
        yield report.append_column("repaired_sha256", pa.array([text.finish()]))


def _symbol(role: Column, fault: str) -> Column:
    return F.substring(F.lit(SYMBOLS), role * 4 + FAULTS.index(fault) + 1, F.lit(1))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    A turn has at most one fault, the first of: blank (only white space),
    duplicate (an earlier turn has the same role and text), truncated (does not
    end in ``.``, ``!`` or ``?``).  Deleting a turn costs 4, relabelling it or
    inserting an empty one 3, and leaving a truncated text in costs 3.  Blank and
    duplicate turns have to go.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours that may not follow each
    other), ``cost``, ``audit`` (initials of the edits Keep, Relabel, Delete and
    Insert; of equally cheap ones the first in the alphabet) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines).

    Turns go by their number, null first; turns with one number go by their
    content.  Null roles and texts are empty.  A null id is a conversation of its
    own.  Other columns are ignored.  No turns give no rows.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("content"))
    # Parts follow each other in the order of the turns, and none holds more than a bounded number of turn numbers.
    rows = rows.withColumn("part", F.when(F.col("turn").isNull(), F.pmod(F.xxhash64("content"), F.lit(PART_TURNS)) - (1 << 62))
                           .otherwise(F.floor(F.col("turn") / PART_TURNS)))
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(end.isin(".", "!", "?"), "none").otherwise("truncated")
    initial = F.coalesce(*[F.when(F.col("role").startswith(one), number) for number, one in enumerate(ROLES[:3])], F.lit(3))
    light = (rows.select("conv_id", "part", "turn", "content", fault.alias("fault"), initial.alias("initial"))
             .groupBy("conv_id", "part", "turn", "content", "fault", "initial").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    place = F.struct("part", "turn")
    again = (light.groupBy(F.col("conv_id").alias("id"), F.col("content").alias("same"))
             .agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last"))
    light = light.join(again, light["conv_id"].eqNullSafe(again["id"]) & (light["content"] == again["same"]), "left")
    letter = F.coalesce(*[F.when(F.col("fault") == name, _symbol(F.col("initial"), name)) for name in FAULTS])
    repeated = _symbol(F.col("initial"), "duplicate")
    copies = F.col("copies")
    symbols = (F.when(F.col("fault") == "blank", F.repeat(letter, copies)).when(F.col("first") < place, F.repeat(repeated, copies))
               .otherwise(F.concat(letter, F.repeat(repeated, copies - 1))))
    joined = lambda found: F.array_join(F.transform(F.sort_array(found), lambda x: x["symbols"]), "")
    parts = (light.groupBy("conv_id", "part")
             .agg(joined(F.collect_list(F.struct("turn", "content", symbols.alias("symbols")))).alias("symbols"),
                  F.size(F.collect_set("turn")).alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high")))
    whole = (parts.groupBy("conv_id")
             .agg(joined(F.collect_list(F.struct("part", "symbols"))).alias("symbols"),
                  F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")))

    @F.pandas_udf(REPORT)
    def report(symbols: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_report(one) for one in symbols], columns=[x.split()[0] for x in REPORT.split(", ")])

    reports = whole.select("conv_id", "gaps", report("symbols").alias("r")).select("conv_id", "gaps", "r.*")
    lines = reports.unionByName(rows.select("conv_id", "part", "turn", "content", "role", "text"), allowMissingColumns=True)
    lines = (lines.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "part", "turn", "content")
             .select(*reports.columns, "role", "text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return lines.mapInArrow(_digests, f"conv_id {kind}, gaps long, {REPORT}, repaired_sha256 string")
