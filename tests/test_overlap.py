"""Release overlap on several files against a brute-force pair count."""

from __future__ import annotations

import itertools
import os
import random

from visitlog.plans import profiles


def test_overlap_matches_brute_force(spark, tmp_path):
    # made-up releases: five files sharing records in many different combinations
    rnd = random.Random(7)
    files = [f"r{i}.csv" for i in range(5)]
    texts = [f"V{j},F{j},M,,,,,,,,,1/{j % 28 + 1}/2014 9:00" for j in range(60)]
    rows = []
    for f in files:
        rows.append((f, 0, "HEADER", None))
        chosen = [t for t in texts if rnd.random() < 0.45] + ["EVERYWHERE,X,Y"]
        chosen += rnd.sample(chosen, 3)  # repeats within a file count once
        rows += [(f, no, t, None) for no, t in enumerate(chosen, start=1)]
    rows.append(("r0.csv", len(rows), "", None))
    path = str(tmp_path / "t")
    os.makedirs(path)
    spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp").write.parquet(
        f"{path}/log_lines.parquet"
    )
    got = {(r.file_a, r.file_b): r.n_shared for r in profiles.release_overlap(spark, path).collect()}
    holdings = {f: {t for g, no, t, _ in rows if g == f and no > 0 and t} for f in files}
    want = {}
    for a, b in itertools.combinations(sorted(files), 2):
        shared = len(holdings[a] & holdings[b])
        if shared:
            want[(a, b)] = shared
    assert got == want
