import math
from collections import Counter

import pytest

from kestrel.operators import categorical as C
from kestrel.plans import viewers as V
from tests.oracle import assert_matches

CASES = [(V.entropy, V.ENTROPY_SQL), (V.information_gain, V.INFORMATION_GAIN_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_gain_of_perfect_and_useless_features(spark):
    rows = [(i % 2, i // 2 % 2, "even" if i % 2 == 0 else "odd") for i in range(16)]
    df = spark.createDataFrame(rows, "parity int, half int, label string")
    assert math.isclose(C.entropy(df, "label").first().entropy, 1.0)
    gain = {r.feature: r.gain for r in C.gains(df, ["parity", "half"], "label").collect()}
    assert math.isclose(gain["parity"], 1.0) and math.isclose(gain["half"], 0.0, abs_tol=1e-12)
    tree = C.id3(df, ["parity", "half"], "label").collect()
    assert [r.split_feature for r in tree if r.depth == 0] == ["parity"] and max(r.depth for r in tree) == 1


def _brute_id3(rows, feats, path="", depth=0, used=(), out=None):
    out = [] if out is None else out
    labels = Counter(r[-1] for r in rows)
    major = sorted(labels.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]

    def ent(rs):
        c = Counter(r[-1] for r in rs)
        n = len(rs)
        return -sum(k / n * math.log2(k / n) for k in c.values())

    best = None
    if len(labels) > 1 and len(used) < len(feats):
        h = ent(rows)
        for i, f in enumerate(feats):
            if f in used:
                continue
            groups = {}
            for r in rows:
                groups.setdefault(r[i], []).append(r)
            g = h - sum(len(v) / len(rows) * ent(v) for v in groups.values())
            if best is None or g > best[0] + 1e-12:
                best = (g, i, f, groups)
    if best is None or best[0] <= 1e-12:
        out.append((path, depth, len(rows), None, major))
        return out
    out.append((path, depth, len(rows), best[2], None))
    for v, rs in best[3].items():
        seg = f"{best[2]}={v}"
        _brute_id3(rs, feats, seg if not path else f"{path}/{seg}", depth + 1, used + (best[2],), out)
    return out


def test_id3_matches_brute_force(spark, data_dir):
    rows = [tuple(r) for r in V.profile_rows(spark, data_dir).collect()]
    want = sorted(_brute_id3(rows, list(V.FEATURES)), key=lambda t: t[0])
    got = sorted((tuple(r) for r in V.id3_tree(spark, data_dir).collect()), key=lambda t: t[0])
    assert got == want
