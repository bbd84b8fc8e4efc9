"""Conversation repair against a search of all edits, on made-up dialogues."""

import functools
import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import conversation_repair
from tidewater.llm.conversation_repair import FAULTS, ROLES, SYMBOLS, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string, part int"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _search(turns):
    """Least (cost, audit, lines) over all edits; ``turns`` are (role, text, fault)."""
    @functools.cache
    def best(at, last, inserted):
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(cost, edit, role, line, rest):
            if (last, role[:1]) in AFTER:
                more = best(rest, AFTER[last, role[:1]], inserted + 1 if edit == "I" else 0)
                found.append((cost + more[0], edit + more[1], (line, *more[2])))

        if inserted < 3:
            for role in ("user", "assistant"):
                add(3, "I", role, f"{role}:", at)
        if at < len(turns):
            role, text, fault = turns[at]
            more = best(at + 1, last, 0)
            found.append((4 + more[0], "D" + more[1], more[2]))
            if fault not in ("blank", "duplicate"):
                left = 3 * (fault == "truncated")
                add(left, "K", role, f"{role}:{text}", at + 1)
                for new in ("user", "assistant"):
                    add(left + 3, "R", new, f"{new}:{text}", at + 1)
        return min(found, default=(1 << 30, "", ()))

    return best(0, "", 0)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 5)), max_size=6))
def test_cheapest_edits_are_the_least_of_all(runs):
    symbols = "".join(symbol * turns for symbol, turns in runs)
    turns = tuple((ROLES[SYMBOLS.index(s) // 4], "", FAULTS[SYMBOLS.index(s) % 4]) for s in symbols)
    assert cheapest_edits(symbols) == _search(turns)[:2]


def _plain(rows):
    """The report of one conversation whose turns are in order."""
    seen, turns = set(), []
    for _, _, role, text, *_ in rows:
        role, text = role or "", text or ""
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "none" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {row[1] for row in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    count = lambda name: sum(fault == name for *_, fault in turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = _search(tuple(turns))
    return (rows[0][0], gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _dialogues():
    random.seed(12)
    texts = ["Yes.", "No!", "Why?", "Well", "", None, " \t\n", "So be it. \r\n", "Ünd", "long " * 9000 + "."]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    return {number: [(number, turn, random.choice(roles), random.choice(texts), "", 0)
                     for turn in sorted(random.sample(range(-5, 40), random.randint(1, 12)))] for number in range(60)}


def test_reports_equal_the_plain_search(spark, monkeypatch):
    dialogues = _dialogues()
    dialogues[None] = [(None, None, "user", "Hello.", "", 0), (None, 7, "user", "Hello.", "", 0)]
    dialogues[99] = [(99, 1, "user", "Again.", "", 0)] * 3 + [(99, 2, "assistant", "Again.", "", 0)] * 2
    rows = [row for dialogue in dialogues.values() for row in dialogue]
    random.shuffle(rows)
    order = lambda row: (row[0] is None, row[0] or 0)
    wanted = sorted(map(_plain, dialogues.values()), key=order)
    for part_turns in (1024, 4):  # also with conversations put together from many parts
        monkeypatch.setattr(conversation_repair, "PART_TURNS", part_turns)
        found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
        assert sorted(map(tuple, found), key=order) == wanted


def test_long_conversations_and_empty_tables(spark):
    turns = spark.range(20_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                           "concat(id, '.') text")
    report = repair_conversations(turns).collect()
    assert [(row.cost, row.audit) for row in report] == [(0, "K" * 20_000)]
    assert repair_conversations(turns.where("false")).count() == 0
