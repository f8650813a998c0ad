"""The manifest equals one built by a plain loop over all rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelflow.llm import manifest

SCHEMA = "doc_id long, source string, text string, path string"
COLUMNS = ("doc_id", "source", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """Root of a list of digests, and the siblings of each on its way there."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 16)
        for a in runs:
            run = digests[a : a + 16]
            for i in range(len(run)):
                for leaf_no in members[a + i]:
                    paths[leaf_no].append(("".join(run[:i]), "".join(run[i + 1 :])))
        members = [sum(members[a : a + 16], []) for a in runs]
        digests = [sha("".join(digests[a : a + 16])) for a in runs]
    return digests[0], paths


def plain_manifest(rows):
    groups = defaultdict(list)
    for doc_id, source, text, _ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), doc_id))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda row: row[:3])
        trees.append(climb([row[2] for row in groups[name]]))
    root, tops = climb([subroot for subroot, _ in trees])
    return [
        (row[3], row[2], subroot, root, path + top)
        for name, (subroot, paths), top in zip(names, trees, tops)
        for row, path in zip(groups[name], paths)
    ]


def prove(df):
    digest = manifest.row_digest([F.col(name) for name in COLUMNS])
    return manifest.prove_rows(df, digest, "source", "doc_id", [F.upper("source").alias("root name")])


@pytest.mark.parametrize("digits", [1, 3])
def test_equals_a_plain_loop(spark, monkeypatch, digits):
    """Blocks of one digit make groups of a few hundred rows climb several rounds."""
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FAN**digits)
    rng = random.Random(1)
    sizes = {"hot": 600, None: 17, "é": 16, "z": 1, "": 2} | {f"s{i}": 1 for i in range(20)}
    rows = [(i, source, rng.choice(["Text", "é\n", "", None]), "x") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[3], rows[3], (None, "hot", "a", None), (None, None, None, None), (7, "hot", "other text", None)]
    rng.shuffle(rows)
    found = prove(spark.createDataFrame(rows, SCHEMA)).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found]
    assert sorted(got, key=repr) == sorted(plain_manifest(rows), key=repr)
    assert {r["root name"] for r in found} == {None if s is None else s.upper() for s in sizes}


def test_a_proof_leads_to_the_root_for_its_own_row_only(spark):
    rows = [(i, "a" if i % 3 else "b", f"text {i}", None) for i in range(100)]
    proved = prove(spark.createDataFrame(rows, SCHEMA))
    other = F.sha2(F.lit("changed"), 256)
    checks = proved.select(
        (manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("own"),
        (manifest.folded(other, F.col("path")) == F.col("root")).alias("changed"),
    )
    assert [tuple(row) for row in checks.distinct().collect()] == [(True, False)]


def test_empty_table(spark):
    assert prove(spark.createDataFrame([], SCHEMA)).count() == 0
