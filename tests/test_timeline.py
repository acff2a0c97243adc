import random

from gaugeflow.operators import timeline
from tests.helpers import readings_df


def brute(rows, gap):
    out_sessions, out_gaps = [], []
    by = {}
    for s, t, v in rows:
        by.setdefault(s, []).append((t, v))
    for s, pts in by.items():
        pts.sort()
        cur = [pts[0]]
        for (t0, _), (t1, v1) in zip(pts, pts[1:]):
            if t1 - t0 > gap:
                out_gaps.append((s, t0, t1))
                out_sessions.append((s, cur[0][0], cur[-1][0], len(cur)))
                cur = []
            cur.append((t1, v1))
        out_sessions.append((s, cur[0][0], cur[-1][0], len(cur)))
    return sorted(out_sessions), sorted(out_gaps)


def test_sessions_and_gaps_match_brute_force_across_chunks(spark):
    rnd = random.Random(2)
    rows, seen = [], set()
    for s in ["hot", "cold", "x"]:
        t = 1_000_000
        for _ in range(300 if s == "hot" else 40):
            t += rnd.choice([1, 5, 30, 200, 700, 5000])
            if (s, t) not in seen:
                seen.add((s, t))
                rows.append((s, t, rnd.randint(0, 9)))
    r = readings_df(spark, rows)
    chunk = 600 * 1_000_000  # small chunks so sessions cross chunk boundaries
    exp_s, exp_g = brute(rows, 600)
    got_s = sorted((x.series, int(x.session_start.timestamp()), int(x.session_end.timestamp()), x.n)
                   for x in timeline.sessions(r, 600, chunk).collect())
    got_g = sorted((x.series, int(x.gap_start.timestamp()), int(x.gap_end.timestamp()))
                   for x in timeline.gaps(r, 600, chunk).collect())
    assert got_s == exp_s
    assert got_g == exp_g


def test_session_sums_are_exact_or_null(spark):
    r = readings_df(spark, [("over", 1, 2**62), ("over", 2, 2**62), ("over", 700, 1), ("back", 1, 2**62), ("back", 2, 2**62), ("back", 3, -2**62)])
    got = {x.series: x.sum_value for x in timeline.sessions(r, 1000, 600 * 1_000_000).collect()}
    assert got == {"over": None, "back": 2**62}
