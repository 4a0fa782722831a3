"""Operators over web pages and vectors, on rows made up for the tests."""

import hashlib

import numpy as np

from fleetscope.llm import centroids, hosts, language, topk


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?q#x", "http://example.org/en/17", "http://example.org/en/2",
            "https://x.com/fr/", "https://x.com/de", "https://x.com?u=http://y.org/", "http://notorg/", "ftp://u.org",
            "https://x.com/de/1", "https://x.com/demo"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in hosts.judge_pages(spark, pages).collect()}
    assert rows == {
        0: ("", "", None), 1: ("", "", None), 2: ("a.example.org", "/es/1", "example.org/es/"),
        3: ("example.org", "/en/17", "example.org/en/1"), 4: ("example.org", "/en/2", "org/"),
        5: ("x.com", "/fr/", "com/fr/"), 6: ("x.com", "/de", None), 7: ("x.com", "", None),
        8: ("notorg", "/", None), 9: ("u.org", "", None),
        10: ("x.com", "/de/1", "com/de/"), 11: ("x.com", "/demo", None)}
    assert hosts.judge_pages(spark, pages.filter("page_id < 0")).count() == 0


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    rows = [(0, "http://bad.com/de/1", ""), (1, "http://farm.net/", '<a href="http://bad.com/de/1">x</a>'),
            (2, "http://good.org/", '<a href="//liked.net/">x</a>'), (3, "http://liked.net/a", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r["page_id"]: r["verdict"] for r in hosts.judge_pages(spark, pages).collect()}
    assert verdicts == {0: "block", 1: "block", 2: "allow", 3: "allow"}


def test_trust_equals_the_solved_equations(spark):
    random = np.random.default_rng(3)
    n = 30
    weights = random.integers(0, 4, (n, n)) * (random.random((n, n)) < 0.1)
    weights[range(n - 1), range(1, n)] += 1  # a chain, so that some hosts are far from the seed
    weights[n - 1] = 0
    links = spark.createDataFrame([("trust", f"h{i}", f"h{j}", float(weights[i, j])) for i, j in np.argwhere(weights)],
                                  "kind string, source string, target string, weight double")
    seeds = spark.createDataFrame([("trust", "h0", 1.0)], "kind string, host string, score double")
    parts = weights / np.maximum(weights.sum(1, keepdims=True), 1)
    exact = np.linalg.solve(np.eye(n) - hosts.DAMPING * parts.T, (1 - hosts.DAMPING) * np.eye(n)[0])
    found = {r["host"]: r["score"] for r in hosts.spread(spark, links, seeds).collect()}
    assert sum(abs(found.get(f"h{i}", 0) - exact[i]) for i in range(n)) < 3 * hosts.TOLERANCE


def test_distrust_reaches_hosts_over_many_links(spark):
    rows = [(0, "http://h0.com/de/1", "")]
    rows += [(i, f"http://h{i}.net/", f'<a href="//h{i - 1}.{"net" if i > 1 else "com"}/">x</a>') for i in range(1, 16)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["verdict"] for r in hosts.judge_pages(spark, pages).collect()} == {"block"}


def test_hosts_and_markup_decide_where_text_does_not(spark):
    german, english = "der Hund und die Katze sind nicht im Haus ", "the dog and the cat are not in the house "
    docs = spark.createDataFrame([(i, (german, english)[i % 2] * 3, ("de", "en")[i % 2]) for i in range(40)],
                                 "doc_id long, text string, lang string")
    rows = [(i, "http://zeitung.de/", f"<html><p>{german}") for i in range(20)]
    rows += [(i, "http://paper.com/", f"<html lang=en><p>{english}") for i in range(20, 40)]
    rows += [(40, "http://zeitung.de/x", None), (41, "http://paper.com/x", ""), (42, None, "<html lang='en'>"), (43, None, german)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["lang"] for r in language.identify(spark, pages, docs).collect()}
    assert len(found) == 44
    assert all(found[i] == "de" for i in [*range(20), 40, 43]) and all(found[i] == "en" for i in [*range(20, 40), 41, 42])
    assert language.identify(spark, pages.filter("page_id < 0"), docs).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BUCKET_ROWS", 40)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    random = np.random.default_rng(1)
    vectors = {i: (random.normal(size=8) * random.choice([0.1, 1, 5])).round(3).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 380)} | {380: [0.0] * 8, 381: [1.0, 2.0], 390: [2.0, 1.0]}
    odd = {400: None, 450: [1.0, None], 500: [float("nan")] * 8, 550: [float("inf")] * 8, 600: []}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    exact = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in (i for i in exact if i % 10 == 0):
        scores = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q and len(v) == len(exact[q]))[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in topk.nearest_embeddings(spark, table, 10, 5, 256).collect()} == expected
    assert topk.nearest_embeddings(spark, table.filter("vec_id < 0"), 10, 5, 256).count() == 0


def test_clusters_equal_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_COLUMNS", 3)
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 7)
    random = np.random.default_rng(2)
    vectors = {i: random.normal(size=8).round(2).tolist() for i in range(200)}
    vectors |= {i: vectors[0] for i in range(200, 300)}
    odd = {400: None, 401: [1.0] * 7 + [None], 402: [float("nan")] * 8, 403: [1.0] * 9, 404: []}
    table = spark.createDataFrame([(i, v, 0) for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, cluster int")
    exact = {i: [int(np.floor(float(np.float32(x)) * 256)) for x in v] for i, v in vectors.items()}

    for k in (6, 500):
        order = sorted(exact, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
        middle = [exact[i] for i in order[:k]]
        choose = lambda: {i: min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(middle)) for i, v in exact.items()}
        for _ in range(5):
            chosen = choose()
            for n in range(len(middle)):
                own = [exact[i] for i, (_, m) in chosen.items() if m == n]
                middle[n] = [sum(column) // len(own) for column in zip(*own)] or middle[n]
        expected = {i: (n, d) for i, (d, n) in choose().items()}
        rows = centroids.cluster_embeddings(spark, table, 8, k, 5, 2, 256).collect()
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == expected
        for r in rows:
            assert r["inertia"] == sum(d for _, d in expected.values())
            assert r["cluster_inertia"] == sum(d for n, d in expected.values() if n == r["cluster"])
            assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middle[r["cluster"]])).encode()).hexdigest()
    assert centroids.cluster_embeddings(spark, table.filter("vec_id = 400"), 8, 6, 5, 2, 256).count() == 0


def test_distances_beyond_floating_point_are_exact():
    large = 2 ** 27
    columns = np.array([[large, -large], [large - 1, 3]], np.int32)
    middle = np.array([[-large, large], [0, 1]], np.int64)
    assert centroids.part_of_distances(columns, middle).tolist() == [
        [sum((int(x) - int(y)) ** 2 for x, y in zip(v, c)) for c in middle] for v in columns]
