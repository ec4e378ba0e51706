"""What each filter of a corpus removes, in every order in which the filters can run.

A document that fails several filters is removed by the first of them, so what a
filter removes depends on the filters before it. The sets of filters that have run
form a lattice: an edge leads from each set to the set with one more filter, and an
order of all filters is a path from the empty set to the full one. What a step of an
order removes depends on its edge alone. So documents are counted once by the filters
they fail, each edge is worked out once from those counts, and every order reads its
steps from the edges. The number of paths that reach an edge from the empty set, times
that of paths from there to the full set, is the number of orders that use the edge;
with these weights the removals of a filter's edges add up to its Shapley value.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.session import cut_lineage

#: More filters have too many orders for a table of all of them.
MOST_FILTERS = 8


def orders_by_edge(filters: int) -> dict[tuple[int, int], int]:
    """How many orders of the filters use each edge (set of filters before, filter), sets as bit masks."""
    full = (1 << filters) - 1
    edges = [(state, f) for state in range(full) for f in range(filters) if not state >> f & 1]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in edges}


def filter_steps(documents: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """What every step of every order of ``filters`` does to each part of the documents.

    ``filters`` maps the name of each filter to the condition on which a document fails
    it, ``losses`` names conditions whose documents are counted where they are removed;
    a null condition counts as false. ``part`` divides the documents; null is a part too.

    Returns ``part``, ``filter_order`` (the names joined), ``step`` (from 1), ``filter``,
    and counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter, but removed before), ``unique_fails`` (failing only its filter),
    each loss, and ``shapley``, what the filter removes in all orders together. Each part
    has a row for every step of every order; an empty table gives an empty result.
    """
    names = list(filters)
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters are needed")
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    counts = (
        documents.select(part.alias("part"), failed.alias("failed"), *(c.alias(f"lost_{n}") for n, c in losses.items()))
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), *(F.count_if(f"lost_{n}").alias(f"lost_{n}") for n in losses))
    )
    edges = [
        F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(n).alias("orders"))
        for (state, f), n in orders_by_edge(len(names)).items()
    ]
    each = counts.select("*", F.inline(F.array(*edges)))
    bit = F.col("bit")
    fails = F.col("failed").bitwiseAND(bit) != 0
    gone = F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    worked_out = each.groupBy("part", "state", "filter", "orders").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == bit).alias("unique_fails"),
        *(total(fails & ~gone, f"lost_{n}").alias(n) for n in losses),
    )
    # At most 128 edges a filter and part, whatever the number of documents.
    worked_out = cut_lineage(worked_out)
    shapley = worked_out.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, start=1):
            steps.append(("".join(names[i] for i in order), step, state, f, names[f]))
            state |= 1 << f
    schema = "filter_order string, step int, state int, filter int, name string"
    steps = documents.sparkSession.createDataFrame(steps, schema)
    same_part = worked_out["part"].eqNullSafe(shapley["part"]) & (worked_out["filter"] == shapley["filter"])
    edges_with_value = worked_out.join(shapley, same_part).select(worked_out["*"], "shapley")
    return edges_with_value.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", F.col("name").alias("filter"), "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    )


def with_repeats(documents: DataFrame, digest: str, id_column: str = "doc_id") -> DataFrame:
    """With ``repeated``: whether a row with a smaller id has the same digest.

    A null id counts as larger than all others; a null digest repeats nothing. Rows that
    share id and digest are alike.
    """
    firsts = documents.groupBy(F.col(digest).alias("first_digest")).agg(F.min(id_column).alias("first_id"))
    first = documents[id_column].eqNullSafe(firsts["first_id"]) & (documents[digest] == firsts["first_digest"])
    repeated = documents[digest].isNotNull() & firsts["first_digest"].isNull()
    return documents.join(firsts, first, "left").select(documents["*"], repeated.alias("repeated"))
