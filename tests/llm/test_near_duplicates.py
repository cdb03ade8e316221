"""Near-duplicate texts and embeddings against brute force on rows made up for the test."""

import re

import numpy as np
import xxhash

from returnscope.llm import simhash, vectors
from returnscope.llm.components import connected_components

EMBEDDINGS = "vec_id bigint, label int, embedding array<float>, id int"


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    links = spark.createDataFrame(chain + star + [(5, 5), (1, 0)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(200)}
    assert connected_components(links.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 16))
    rows = [(i, int(i % 3) if i % 17 else None, (centre[i % 6] + rng.normal(scale=0.25, size=16)).tolist(), 7) for i in range(400)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(500 + i, 0, v, 7) for i, v in enumerate(odd)] + [rows[0], (None, 0, rows[0][2], 7)]
    frame = spark.createDataFrame(rows, EMBEDDINGS)
    found = vectors.near_duplicate_vectors(frame, "vec_id", "embedding", "label", min_cosine=0.93, task_rows=16).collect()
    x = np.array([r[2] for r in rows[:400]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = [(i, j) for i, j in np.argwhere(x @ x.T >= 0.93).tolist() if i != j and rows[i][1] == rows[j][1] is not None]
    group, links = smallest_reachable(range(400), linked), np.bincount([i for i, _ in linked], minlength=400)
    assert len(linked) > 1000 and len(found) == 407
    for r in found:
        if r.vec_id is None or r.vec_id >= 500:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
        else:
            assert (r.n_links, r.component_id) == (links[r.vec_id], group[r.vec_id]) and r.kept == (r.vec_id == r.component_id)
    assert vectors.near_duplicate_vectors(frame.limit(0), "vec_id", "embedding", "label").count() == 0


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_match_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \t\n", "One", "one", "ÄÖ ü\x0bz"]
    for _ in range(12):
        words = [f"w{k}" for k in rng.integers(0, 900, 120)]
        for _ in range(12):
            words[rng.integers(0, 120)] = f"x{rng.integers(0, 9)}"
            texts.append(" ".join(words))
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(frame, "doc_id", "text").collect()}
    bits = [reference_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == bits
    linked = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4]
    group = smallest_reachable(range(len(bits)), linked)
    assert len(linked) > 20 and {i: r.component_id for i, r in found.items()} == group


def test_every_pair_of_near_fingerprints_meets(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(-(2**63), 2**63 - 1, 300)
    near = [int(b) ^ int(sum(1 << int(k) for k in rng.choice(63, 4, replace=False))) for b in base]
    frame = spark.createDataFrame([(int(v),) for v in {*map(int, base), *near}], "fingerprint bigint")
    links = simhash.linked_fingerprints(frame, 4)
    group = {r.node: r.component for r in connected_components(links).collect()}
    assert all(group[int(a)] == group[b] for a, b in zip(base, near, strict=True))
