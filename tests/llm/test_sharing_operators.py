"""Shared lines, clusters and spelling variants against brute-force versions. All rows are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loyaltyspark.llm import centroids, shared_lines, spelling

DOCUMENTS = "doc_id bigint, text string, keep int, line string, n int"


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def kept_lines(texts: dict[tuple[int, int], str | None]) -> Counter:
    """Reports of distinct (doc_id, number) documents, by scanning every line."""
    key = {}
    holders = defaultdict(set)
    for doc, text in texts.items():
        key[doc] = [lowered(line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]
        for k in key[doc]:
            holders[k].add(doc)
    out = Counter()
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        left = [line for line, k in zip(lines, key[doc], strict=True) if len(k) < 20 or len(holders[k]) < 3 or doc == max(holders[k])]
        out[doc[0], len(lines), len(lines) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest()] += 1
    return out


@pytest.fixture(scope="module")
def pages() -> dict[tuple[int, int], str | None]:
    rng = random.Random(11)
    common = ["  All rights of this page are reserved\r", "ALL RIGHTS of this page are reserved", "Überall dieselbe Zeile im Text", "überall dieselbe Zeile im Text", "short line", "nineteen characters", "twenty characters ok"]
    texts: dict[tuple[int, int], str | None] = {(k, 0): "\n".join(rng.choices([*common, f"a line that only {k} has", ""], k=rng.randint(1, 30))) for k in range(60)}
    return texts | {(60, 0): None, (61, 0): "", (62, 0): "\n\n", (63, 0): "twenty characters ok\n" * 40_000, (64, 0): common[1]}


def test_shared_lines_equal_a_scan_of_all_lines(spark, pages):
    rows = [(k, text, 1, "x", 2) for (k, _), text in pages.items()]
    found = shared_lines.shared_line_report(spark.createDataFrame(rows, DOCUMENTS).repartition(5)).collect()
    assert Counter(map(tuple, found)) == kept_lines(pages)


def test_frequent_lines_may_be_settled_either_way(spark, pages, monkeypatch):
    rows = [(k, text, 1, "x", 2) for (k, _), text in pages.items()]
    monkeypatch.setattr(shared_lines, "FREQUENT_KEYS", 1)
    found = shared_lines.shared_line_report(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter(map(tuple, found)) == kept_lines(pages)


def test_shared_lines_of_repeated_and_missing_identifiers(spark):
    line = "the same long line everywhere"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, "something else"), (3, f"{line}\nx")]
    found = shared_lines.remove_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = [(1, 1, 1, ""), (1, 1, 1, ""), (2, 1, 1, ""), (None, 1, 1, ""), (None, 1, 0, "something else"), (3, 2, 0, f"{line}\nx")]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert shared_lines.shared_line_report(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def clusters_by_full_scans(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in usable])
    order = sorted(range(len(usable)), key=lambda i: (hashlib.sha256(f"2:{usable[i][0]}".encode()).hexdigest(), usable[i][1]))
    middle = points[order[:k]]
    for step in range(rounds + 1):
        distances = ((points[:, None] - middle) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            middle = np.array([points[nearest == j].sum(axis=0) // max(1, (nearest == j).sum()) if (nearest == j).any() else old for j, old in enumerate(middle)])
    distance = distances.min(axis=1)
    return sorted((i, int(j), int(d), int(distance[nearest == j].sum()), int(distance.sum())) for (i, _), j, d in zip(usable, nearest, distance, strict=True))


@pytest.mark.parametrize(("k", "size"), [(7, 1.0), (1, 1.0), (500, 1.0), (5, 400_000.0)])
def test_clusters_equal_full_scans(spark, k, size):
    rng = random.Random(k)
    # Few different values, so that many vectors are equally far from two centroids.
    rows = [(i, [size * rng.randint(-9, 9) / 9 + rng.choice([0, 3]) for _ in range(3)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0, 2.0]), (303, [1.0, None, 2.0]), (304, [math.nan, 0.0, 0.0]), (305, [math.inf, 0.0, 0.0]), (7, [0.5, 0.5, 0.5]), (8, rows[8][1])]
    vectors = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id bigint, embedding array<double>, cluster int, point string").repartition(4)
    found = centroids.centroid_clusters(vectors, k=k, rounds=4, dimensions=3)
    assert sorted(tuple(row)[:5] for row in found.collect()) == clusters_by_full_scans(rows, k, 4)


def test_clusters_of_no_usable_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert centroids.centroid_clusters(spark.createDataFrame([(1, [1.0]), (2, None)], schema)).count() == 0
    unnamed = centroids.centroid_clusters(spark.createDataFrame([(None, [1.0]), (None, [2.0]), (3, [9.0])], schema), k=1, dimensions=1).collect()
    assert {row["vec_id"] for row in unnamed} == {None, 3}


def test_only_vectors_with_spent_gaps_are_scanned_again(spark, monkeypatch):
    points = np.array([[0], [1], [100], [101]], dtype=np.int32)
    row = {"points": points.tobytes(), "sizes": b"", "gaps": b"", "members": b""}
    middle = np.array([[0], [100]])
    _, heaps, _ = centroids._reassign(row, middle, np.zeros(2))
    row["sizes"], row["gaps"], row["members"] = heaps.packed()
    scanned = []
    monkeypatch.setattr(centroids, "squared_distances", lambda p, c, real=centroids.squared_distances: scanned.append(len(p)) or real(p, c))
    centroids._reassign(row, middle, np.array([50.0, 50.0]))
    assert scanned == []
    centroids._reassign(row, middle, np.array([98.5, 50.0]))
    assert scanned == [1]


def variants_by_all_pairs(texts: list[str | None]) -> set[tuple]:
    n = Counter(lowered(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: k for word, k in n.items() if len(word) >= 6 and k >= 5}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    links = {word: [other for other in n if near(word, other)] for word in n}
    forms = {}
    for word, others in links.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 5 * n[word]:
            forms[word] = best

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(word, forms.get(word), root(word), k, len(links[word]), n.get(forms.get(word))) for word, k in n.items()}


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = {"aabbaab": 800, "aabbab": 150, "abbbab": 25, "abbbabà": 5, "ÿzzzzz": 9, "zzzzzz": 9, "zzzzzzz": 45, "single": 3, "short": 99}
    counts |= {"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.randint(4, 60) for _ in range(250)}
    counts |= {"q" * 30_000: 5, "q" * 30_001: 6}
    runs = [word.title() if rng.random() < 0.1 else word for word, k in counts.items() for _ in range(k)]
    runs = [run for run in runs if not re.search("[À-Þ]", run)]
    rng.shuffle(runs)
    texts = [*(rng.choice(" -\n1×÷ā").join(runs[i : i + 50]) for i in range(0, len(runs), 50)), None, "", "1 2"]
    documents = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int").repartition(3)
    found = {tuple(row) for row in spelling.spelling_variants(documents).collect()}
    assert found == variants_by_all_pairs(texts)


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
