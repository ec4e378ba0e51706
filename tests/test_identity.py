"""DOI-linked clusters against union-find, on made-up chains and on the landed records."""

from __future__ import annotations

from pyspark.sql import functions as F

from metaweave.operators.components import connected_components
from metaweave.plans import identity


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key in by_key:
            a, b = find(node), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    return {n: find(n) for n in parent}


def test_components_of_a_made_up_chain(spark):
    # Made-up graph: a long chain, a pair joined twice, and a node joined to itself.
    edges = [(i, i + 1) for i in range(100, 400)] + [(7, 5), (5, 7), (9, 9)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {i: 100 for i in range(100, 401)} | {5: 5, 7: 5}


def test_duplicate_clusters_match_union_find(spark, odd_dir):
    dois = identity.record_dois(spark, odd_dir)
    edges = [(f"{r['repo_code']}\u0000{r['oai_id']}", r["doi"]) for r in dois.collect()]
    comp = union_find(edges)
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    expected = {
        (root.replace("\u0000", ":"), node.split("\u0000")[0], node.split("\u0000")[1], sizes[root])
        for node, root in comp.items()
        if sizes[root] > 1
    }
    got = {
        tuple(r)
        for r in identity.duplicate_clusters(spark, odd_dir).select("cluster_id", "repo_code", "oai_id", "cluster_size").collect()
    }
    assert got == expected


def test_cross_repository_duplicates_span_repositories(spark, odd_dir):
    df = identity.cross_repository_doi_duplicates(spark, odd_dir)
    assert df.where(F.col("n_repositories") < 2).count() == 0
    assert df.where(F.size("repo_codes") != F.col("n_repositories")).count() == 0
