import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from supportlens.jobs import traces as jobs
from supportlens.operators import traces
from supportlens.operators.percentiles import exact_percentiles
from tests.test_traces import SPAN_SCHEMA, span

UTC = dt.timezone.utc
START = dt.datetime(2025, 1, 1, tzinfo=UTC)


def at(ms):
    return START + dt.timedelta(milliseconds=ms)


def plain_breakdown(spans):
    """Mark every millisecond of a span in which a child runs."""
    spans = {s[1]: s for s in spans if s[6] and s[6] >= s[5]}
    own = defaultdict(list)
    for s in spans.values():
        def ms(t):
            return round((t - START).total_seconds() * 1000)

        busy = set()
        for c in spans.values():
            if c[0] == s[0] and c[2] == s[1] and c[1] != s[1]:
                busy |= set(range(max(ms(c[5]), ms(s[5])), min(ms(c[6]), ms(s[6]))))
        own[s[12], s[3]].append((ms(s[6]) - ms(s[5]) - len(busy), s[7] == "ERROR"))
    totals = defaultdict(int)
    for (version, _), times in own.items():
        totals[version] += sum(t for t, _ in times)
    return {key: (len(times), sum(t for t, _ in times),
                  sum(t for t, _ in times) / totals[key[0]] if totals[key[0]] else None,
                  sum(t for t, bad in times if bad), np.percentile([t for t, _ in times], 95))
            for key, times in own.items()}


def test_breakdown_equals_marking_every_millisecond(spark):
    # Made-up traces: children overlap, nest, stick out of their parent, name themselves, or never end.
    rng, rows = random.Random(4), []
    for i in range(60):
        for j in range(rng.randint(1, 9)):
            start, length = rng.randint(0, 60), rng.choice([0, -3, rng.randint(0, 60), rng.randint(0, 60)])
            parent = f"s{i}-{rng.randint(0, j)}" if j else None
            rows.append(span(f"t{i}", f"s{i}-{j}", parent, rng.choice(["LLM", "TOOL", "AGENT"]), at(start),
                             None if rng.random() < 0.1 else at(start + length), rng.choice(["OK", "OK", "ERROR"]),
                             version=rng.choice(["v1", "v2"])))
    found = traces.latency_breakdown(spark.createDataFrame(rows + rows[:30], SPAN_SCHEMA)).collect()
    expected = plain_breakdown(rows)
    assert {(r.version, r.kind) for r in found} == set(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.version, r.kind])


def test_shares_add_up_on_stored_spans(spark, small_dir):
    shares = defaultdict(float)
    for r in jobs.latency_breakdown(spark, small_dir).collect():
        shares[r.version] += r.share
    assert shares and all(s == pytest.approx(1) for s in shares.values())


def test_percentiles_equal_sorting_the_group(spark):
    rng = random.Random(9)
    groups = {"a": [rng.gauss(0, 1) for _ in range(30_000)], "b": [rng.randint(0, 3) for _ in range(9000)],
              None: [5.0], "c": [float(i) for i in range(2001)]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    points = {"p0": 0.0, "p3": 0.03, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    found = {r["g"]: tuple(r)[1:] for r in exact_percentiles(df, ["g"], "v", points, accuracy=1000).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g] == pytest.approx([np.percentile(values, 100 * q) for q in points.values()])


def test_deep_trees_take_few_rounds(spark, monkeypatch):
    # A made-up chain of 100 calls, a cycle and a missing parent.
    rows = [span("t", f"s{i}", f"s{i - 1}" if i else None, "LLM", START) for i in range(100)]
    rows += [span("t", "x", "y", "LLM", START), span("t", "y", "x", "LLM", START), span("t", "z", "gone", "LLM", START)]
    rounds, checkpoint = [], traces.reliable_checkpoint
    monkeypatch.setattr(traces, "reliable_checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    found = {r.span_id: (r.depth, r.root_span_id) for r in traces.span_tree_depth(spark.createDataFrame(rows, SPAN_SCHEMA)).collect()}
    assert found == {f"s{i}": (i, "s0") for i in range(100)} | dict.fromkeys("xyz", (None, None))
    assert len(rounds) <= 10
