import hashlib
import itertools
import random
import re
from collections import defaultdict

from supportlens.llm.dialogue import cheapest, joined, parse_conversations, span_cell, transcript_hashes

PROPER = re.compile(r"(s?(ua)+)?")


def every_repair(roles, faults):
    """Cost and letters of the best edits, found by trying all of up to two insertions at each gap."""
    best = None
    ways = []
    for role, fault in zip(roles, faults, strict=True):
        own = [(2, "D", "")]
        if fault not in "bd":
            extra = 5 * (fault == "t")
            own += [(extra, "K", role), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        ways += [[(0, "", ""), (5, "I", "u"), (5, "I", "a"), (10, "II", "ua"), (10, "II", "au")], own]
    ways.append(ways[0] if ways else [(0, "", "")])
    for edits in itertools.product(*ways):
        cost, letters, left = sum(e[0] for e in edits), "".join(e[1] for e in edits), "".join(e[2] for e in edits)
        if PROPER.fullmatch(left) and (best is None or (cost, letters) < best):
            best = cost, letters
    return best


def test_equals_trying_every_edit():
    turns = [role + fault for role in "sua-" for fault in "-bt"]
    cases = [case for n in range(3) for case in itertools.product(turns, repeat=n)]
    cases += [random.Random(n).choices(turns, k=3) for n in range(60)]
    for case in cases:
        roles, faults = ("".join(turn[i] for turn in case) for i in (0, 1))
        assert cheapest(span_cell(roles, faults)) == every_repair(roles, faults)


def test_every_way_to_cut_a_span_gives_the_same_cell():
    rng = random.Random(5)
    for _ in range(100):
        n = rng.randint(2, 60)
        roles, faults = "".join(rng.choices("sua-", k=n)), "".join(rng.choices("---bdt", k=n))
        cut = rng.randint(1, n - 1)
        assert span_cell(roles, faults) == joined(span_cell(roles[:cut], faults[:cut]), span_cell(roles[cut:], faults[cut:]))


def plain_report(turns):
    """Counts, repair and repaired text of one conversation, turn by turn."""
    turns = sorted(((n is not None, n or 0, r or " ", " " if t is None else t) for n, r, t in turns))
    faults, seen = "", set()
    for _, _, role, text in turns:
        own = text.strip(" \t\n\x0b\x0c\r")
        faults += "b" if not own else "d" if (role, text) in seen else "-" if own[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join(r[0] if r[0] in "sua" else "-" for _, _, r, _ in turns)
    cost, audit = cheapest(span_cell(roles, faults))
    numbers = {n for known, n, _, _ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
    left, given = [], iter(turns)
    for edit in audit:
        turn = (0, 0, "", "") if edit == "I" else next(given)
        if edit != "D":
            left.append((edit, turn[2], turn[3]))
    pattern = (["system"] if len(left) % 2 else []) + ["user", "assistant"] * (len(left) // 2)
    lines = [f"{r if e == 'K' else p}:{t}" for (e, r, t), p in zip(left, pattern, strict=True)]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest


def test_equals_reading_turn_by_turn(spark):
    # Made-up turns: odd roles, repeated and missing numbers, blank and broken-off texts, one long conversation.
    rng = random.Random(2)
    texts = ["Yes.", "No", " ", "", None, "Why? ", "So\n", "Well!"]
    rows = []
    for conv in [*range(150), None, 900]:
        for n in range(1500 if conv == 900 else rng.randint(1, 9)):
            turn = None if rng.random() < 0.05 else n + (rng.random() < 0.1)
            role = ("user", "assistant")[n % 2] if rng.random() < 0.8 else rng.choice(["system", "tool", None, "user"])
            text = f"{n}." if rng.random() < 0.6 else rng.choice(texts)
            rows.append((conv, turn, role, text, 1))
    given = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place int")
    reports, turns = parse_conversations(given)
    hashes = {r["conv_id"]: r["sha256"] for r in transcript_hashes(turns).collect()}
    found = {r[0]: (*r[1:], hashes.get(r[0])) for r in reports.collect()}
    expected = defaultdict(list)
    for conv, *turn, _ in rows:
        expected[conv].append(turn)
    assert found == {conv: plain_report(own) for conv, own in expected.items()}


def test_no_rows(spark):
    reports, turns = parse_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    assert reports.count() == 0 and transcript_hashes(turns).count() == 0
