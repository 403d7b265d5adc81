"""Conversation repair against a search over all repairs; all messages are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from flowrank.llm import conversations as conv

ROWS = "conv_id long, turn long, role string, text string, audit int"
LEGAL = re.compile("(s?(ua)+)?")


def all_repairs(messages):
    """Least ``(cost, edits)`` found by trying every repair with up to four inserted messages."""
    best = (10 ** 9, "")

    def go(at, cost, edits, roles, inserted):
        nonlocal best
        if (cost, edits) >= best and cost > best[0]:
            return
        if at == len(messages) and LEGAL.fullmatch(roles):
            best = min(best, (cost, edits))
        if inserted < 4:
            for role in "ua":
                go(at, cost + 5, edits + "I", roles + role, inserted + 1)
        if at < len(messages):
            initial, fault = messages[at]
            go(at + 1, cost + 2, edits + "D", roles, inserted)
            if fault not in "bd":
                extra = 5 if fault == "t" else 0
                go(at + 1, cost + extra, edits + "K", roles + initial, inserted)
                for role in "ua":
                    go(at + 1, cost + extra + 1, edits + "R", roles + role, inserted)

    go(0, 0, "", "", 0)
    return best


def test_cheapest_edits_match_all_repairs():
    rng = random.Random(3)
    for _ in range(400):
        messages = [(rng.choice("sssuuuaaax "), rng.choice("---ttbd")) for _ in range(rng.randrange(5))]
        assert conv.cheapest_edits(messages) == all_repairs(messages) == repair_by_rows(messages), messages


def test_a_long_conversation_is_quick():
    messages = [("u", "-"), ("a", "t"), ("a", "-"), ("u", "d")] * 20_000
    cost, edits = conv.cheapest_edits(messages)
    assert len(edits) >= len(messages) and cost > 0


def repair_by_rows(messages):
    """Least ``(cost, edits)``, from the cheapest way to every last role after each message."""
    best = {"": (0, "")}
    for message in [*messages, None]:
        for _ in range(2):
            for last, (cost, edits) in list(best.items()):
                due = "a" if last == "u" else "u"
                best[due] = min(best.get(due, (10 ** 9, "")), (cost + 5, edits + "I"))
        if message:
            initial, fault = message
            extra, after = 5 if fault == "t" else 0, {}
            for last, (cost, edits) in best.items():
                due = "a" if last == "u" else "u"
                ways = [(last, cost + 2, "D")]
                if fault not in "bd":
                    ways += [(due, cost + 1 + extra, "R")] + [(initial, cost + extra, "K")] * (initial == due or (initial, last) == ("s", ""))
                for role, total, edit in ways:
                    after[role] = min(after.get(role, (10 ** 9, "")), (total, edits + edit))
            best = after
    return min(best.get(role, (10 ** 9, "")) for role in ("", "a"))


def expected(rows, repair=all_repairs):
    """Faults, cost and repaired text of each conversation, message by message."""
    groups = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        groups[conv_id].append((turn is not None, turn or 0, role or " ", text if text is not None else " "))
    out = {}
    for conv_id, own in groups.items():
        own.sort(key=lambda r: r[:3])
        seen, messages = set(), []
        for _, _, role, text in own:
            solid = text.strip(" \t\n\r\x0b\x0c")
            messages.append((role[:1], "b" if not solid else "d" if (role, text) in seen else "-" if solid[-1] in ".!?" else "t"))
            seen.add((role, text))
        cost, audit = repair(messages)
        lines, roles, left = [], "", iter(own)
        for edit in audit:
            role, text = next(left)[2:] if edit != "I" else ("", "")
            if edit == "D":
                continue
            if edit in "RI":
                role = "assistant" if roles.endswith("u") else "user"
            roles += role[:1]
            lines.append(f"{role}:{text}")
        turns = [r[1] for r in own if r[0]]
        faults = [f for _, f in messages]
        pairs = [a + b for (a, _), (b, _) in zip(messages, messages[1:])]
        out[conv_id] = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("b"), faults.count("d"), faults.count("t"),
                        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_conversations_match_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for conv_id in range(150):
        for turn in rng.sample(range(8), rng.randrange(1, 6)):
            row = (conv_id, rng.choice([turn] * 9 + [None]), rng.choice(["user", "assistant", "system", "user", "assistant", None, "tool", ""]),
                   rng.choice(["Yes.", "No!", "Why? ", "because", "\n \t", "", None, "é中.", f"Turn {turn}."]), 1)
            # Messages of one turn are told apart by role alone here.
            if not any(r[:3] == row[:3] and r[3] != row[3] for r in rows):
                rows += [row] * rng.choice([1, 1, 1, 2])
    found = conv.repaired_conversations(spark.createDataFrame(rows, ROWS).repartition(7)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {k: v for k, v in expected(rows).items()}


def test_no_conversations(spark):
    assert conv.repaired_conversations(spark.createDataFrame([], ROWS)).collect() == []


@pytest.mark.parametrize("role", ["user", None])
def test_a_conversation_may_lose_all_messages(spark, role):
    row = conv.repaired_conversations(spark.createDataFrame([(None, None, role, "", 1)], ROWS)).first()
    assert row["cost"] == 2 and row["audit"] == "D" and row["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
