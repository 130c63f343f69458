"""Vector codes, near vectors and dataset manifests against plain versions, on made-up rows with odd ones."""

import hashlib
import math
import random

import numpy as np
import pytest

from textflow.llm import manifest, near_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, size string"


def made_up_vectors():
    """Random vectors with copies, near copies, shorter ones and ones that are no vectors."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    near = base[:1] + rng.normal(size=(60, 16)) * 0.12 * np.linspace(0, 3, 60)[:, None]
    rows = [*base, *near, *base[:5], *(2 * base[5:8]), base[9][:13], np.zeros(16)]
    vectors = [[float(np.float32(x)) for x in row] for row in rows]
    return [*vectors, None, [1.0, None] * 8, [math.nan] * 16, [math.inf] + [0.0] * 15, []]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i * 2, v, i % 3 or None, "x", "y") for i, v in enumerate(made_up_vectors())]
    rows.append((2, made_up_vectors()[1], 1, "x", "y"))  # a repeated row
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def usable(row):
    return row.embedding is not None and all(x is not None and math.isfinite(x) for x in row.embedding)


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry, in whole numbers."""
    table = np.zeros((len(rows), 16), np.int64)
    for i, row in enumerate(rows):
        table[i, : len(row.embedding)] = [math.floor(4096 * x) for x in row.embedding]
    table = table.reshape(len(rows), parts, -1)
    books = table[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        away = ((table[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = away.argmin(axis=2)
        if step == rounds:
            return nearest, away.min(axis=2).sum(axis=1), books
        for part in range(parts):
            for entry in range(entries):
                own = table[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)


def test_vector_codes_equal_plain_ones(vectors):
    coded = vector_codes.compress(vectors, parts=4, entries=6, rounds=3)
    rows = sorted(filter(usable, vectors.collect()), key=lambda row: (row.vec_id, row.embedding))
    nearest, error, books = plain_codes(rows, 4, 6, 3)
    assert (coded.codebooks == books).all()
    labels = {label: sum(int(e) for row, e in zip(rows, error) if row.label == label) for label in {r.label for r in rows}}
    wanted = sorted((row.vec_id, bytes(n.tolist()).hex(), int(e), labels[row.label]) for row, n, e in zip(rows, nearest, error))
    found = vector_codes.with_label_errors(coded.rows).select("vec_id", "code", "error", "label_error").collect()
    assert sorted(map(tuple, found)) == wanted


def test_trees_give_the_nearest_entries():
    rng = np.random.default_rng(1)
    for points in (rng.normal(size=(3000, 4)), rng.integers(0, 3, (2000, 4)), np.repeat(rng.normal(size=(9, 4)), 150, axis=0)):
        points = np.floor(points * 400)
        entries = points[rng.integers(0, len(points), 12)]  # some of them equal
        order, balls = vector_codes.build_tree(points)
        assert sorted(order) == list(range(len(points)))
        whole, nearest = vector_codes._owners(points[order], balls, entries)
        for ball, entry in whole.tolist():
            assert (nearest[balls.start[ball]: balls.stop[ball]] == -1).all()
            nearest[balls.start[ball]: balls.stop[ball]] = entry
        assert (nearest == ((points[order][:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_clustered_parts_are_owned_whole():
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(8, 4)) * 40_000
    points = np.floor(np.repeat(middles, 400, axis=0) + rng.normal(size=(3200, 4)) * 10)
    order, balls = vector_codes.build_tree(points)
    assert (vector_codes._owners(points[order], balls, np.floor(middles))[1] == -1).mean() > 0.9


def test_no_vectors(spark):
    nothing = spark.createDataFrame([(1, None, 1, "x", "y")], SCHEMA)
    for table in (nothing, nothing.limit(0)):
        coded = vector_codes.compress(table)
        assert vector_codes.with_label_errors(coded.rows).count() == 0
        assert near_vectors.group_near_vectors(table).count() == table.count()


def test_vectors_out_of_range_are_refused(spark):
    with pytest.raises(Exception, match="must lie between"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30] * 8, 1, "x", "y")], SCHEMA))


def plain_groups(rows, similarity):
    """Links and smallest ids, from all pairs."""
    table = np.zeros((len(rows), 16))
    for i, row in enumerate(rows):
        if usable(row):
            table[i, : len(row.embedding)] = row.embedding
    lengths = np.linalg.norm(table, axis=1, keepdims=True)
    table /= np.where(lengths > 0, lengths, 1)
    linked = table @ table.T >= similarity
    np.fill_diagonal(linked, False)
    smallest = np.array([row.vec_id for row in rows])
    for _ in rows:
        smallest = np.minimum(smallest, np.where(linked, smallest, 10**9).min(axis=1))
    return sorted((row.vec_id, int(n), int(s), row.vec_id == s) for row, n, s in zip(rows, linked.sum(axis=1), smallest))


@pytest.mark.parametrize("block", [2048, 40])
def test_near_vectors_equal_all_pairs(vectors, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)  # smaller than the largest cap: cut into blocks
    found = near_vectors.group_near_vectors(vectors, 0.9).collect()
    wanted = plain_groups(vectors.collect(), 0.9)
    assert sorted(map(tuple, found)) == wanted
    assert sum(row[1] > 0 for row in wanted) > 20


def test_caps_miss_few_pairs_at_any_size():
    rng = np.random.default_rng(9)
    one, other = rng.normal(size=(2, 3000, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    pair = np.concatenate([one, 0.9 * one + math.sqrt(1 - 0.81) * other]).astype(np.float32)
    for n in (3_000, 100_000, 2_000_000):
        directions = near_vectors.Directions(48, n, 0.9)
        row, cap, _ = directions.caps_near(pair, directions.edge)
        caps = [set() for _ in pair]
        for r, c in zip(row.tolist(), cap.tolist()):
            caps[r].add(c)
        assert sum(not (caps[i] & caps[i + 3000]) for i in range(3000)) < 0.015 * 3000
        assert len(row) < 60 * len(pair)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's digests before and after it on the way up."""
    level, members, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [(level[i:i + 8], members[i:i + 8]) for i in range(0, len(level), 8)]
        for run, groups in runs:
            for k, group in enumerate(groups):
                for leaf in group:
                    paths[leaf] += ["".join(run[:k]), "".join(run[k + 1:])]
        level, members = [sha("".join(run)) for run, _ in runs], [sum(groups, []) for _, groups in runs]
    return level[0], paths


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 9, 1], [600, 513, 8], [4200, 512, 2]])
def test_manifest_equals_a_plain_tree(spark, sizes):
    groups = [None, "a", "z", "é"][-len(sizes):] if len(sizes) > 1 else [None]
    rows = [(i, group, sha(f"{group} {i}"), sha("changed") if i % 3 == 1 else None)
            for group, size in zip(groups, sizes) for i in range(size)]
    wanted = []
    trees = [plain_tree([row[2] for row in rows if row[1] == group]) for group in groups]
    root, tops = plain_tree([tree[0] for tree in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip([row for row in rows if row[1] == group], paths):
            path = path + top
            folded = manifest.fold(row[3] or row[2], path)
            wanted.append((row[0], row[2], subroot, root, sha("".join(path)), folded, row[3] is None))
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "id long, group string, leaf string, claim string").repartition(4)
    assert sorted(map(tuple, manifest.prove(table).collect())) == sorted(wanted)


def test_manifest_of_odd_rows(spark):
    table = spark.createDataFrame([(None, None, sha("a"), None), (1, None, sha("b"), None), (1, None, sha("b"), None)],
                                  "id long, group string, leaf string, claim string")
    found = manifest.prove(table).collect()
    assert len(found) == 3 and all(row.verified and row.root == sha(sha("a") + sha("b") + sha("b")) for row in found)
    assert manifest.prove(table.limit(0)).count() == 0


def test_row_digest_tells_values_apart(spark):
    table = spark.createDataFrame([("é", None), ("", "é"), (None, "-")], "a string, b string")
    found = [row[0] for row in table.select(manifest.row_digest([table.a, table.b])).collect()]
    assert found == [sha("2:é-"), sha("0:2:é"), sha("-1:-")]
