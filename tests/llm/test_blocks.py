import numpy as np
import pyarrow as pa
import pytest

from supportlens.llm import blocks


@pytest.mark.parametrize("buckets", [1, 3, 4])
def test_totals_of_narrow_keys_are_never_too_low(monkeypatch, buckets):
    monkeypatch.setattr(blocks, "_RANGE_KEYS", 1000)  # several ranges, as for a large corpus
    rng = np.random.default_rng(2)
    every = np.unique(rng.integers(0, 2**64, 9000, dtype=np.uint64))
    keys = [np.sort(rng.choice(every, 5000, replace=False)) for _ in range(4)]
    ones = np.ones(5000, np.uint32)
    asked = pa.concat_tables(blocks._send(b, k, ones, buckets, np.uint32) for b, k in enumerate(keys)).to_pandas()
    found = [blocks._add_up(pa.Table.from_pandas(own), np.uint32) for _, own in asked.groupby("bucket")]
    totals = pa.concat_tables(found).to_pandas().sort_values(["block", "bucket"])
    for block, own in totals.groupby("block"):
        got = np.concatenate([blocks._unpacked(t, np.int64) for t in own["totals"]])
        expected = sum(np.isin(keys[block], k) for k in keys)
        assert (got >= expected).all() and (got == expected).mean() > 0.99


def test_keys_are_sent_in_few_bytes():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**64, 400_000, dtype=np.uint64))
    weights = np.ones(len(keys), np.uint32)
    sent = blocks._send(0, keys, weights, 5, np.uint64)
    assert sent.nbytes < 7 * len(keys)
    back = [blocks._unpacked(w, np.uint32) for w in sent["weights"].to_pylist()]
    assert (np.concatenate(back) == weights).all()
