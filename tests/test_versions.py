"""Version intervals agree with a straightforward per-key walk, also for a key with
many rows spread over many days (all rows made up for the test)."""

import datetime as dt
import random

from sendready.operators.versions import version_intervals


def brute(rows):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], tuple((v is not None, v or "") for v in r[2:])))
        opens = [r for i, r in enumerate(rs) if i == 0 or rs[i - 1][2:] != r[2:]]
        for i, r in enumerate(opens):
            nxt = opens[i + 1][1] if i + 1 < len(opens) else None
            out.append((k, *r[2:], r[1], nxt, nxt is None))
    return sorted(out, key=repr)


def test_matches_per_key_walk_with_a_hot_key(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(600):   # the hot key: many rows over many days, values flip back and forth
        rows.append(("hot", base + dt.timedelta(hours=rng.randrange(24 * 40)),
                     rng.choice(["a", "b", None]), rng.choice(["x", "y"])))
    for k in range(50):
        for j in range(rng.randrange(1, 4)):
            rows.append((f"k{k}", base + dt.timedelta(days=rng.randrange(5)),
                         rng.choice(["a", "b"]), None))
    rows += rows[:20]      # identical repeats
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v1 string, v2 string")
    got = version_intervals(df, ["k"], "t", ["v1", "v2"]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute(rows)
