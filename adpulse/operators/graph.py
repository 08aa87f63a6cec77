"""Connected components of undirected graphs, on DataFrames.

The algorithm alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Edges are kept oriented from
the larger to the smaller vertex id. Each step is a `groupBy(...).min()` and a join, so
a vertex's neighbourhood is never gathered in one place: a hub with millions of
neighbours costs map-side partial minima and a skew-split join, not one huge row.
The number of rounds grows with the logarithm of the component size, not its diameter,
so long chains converge quickly. Each step is written to the shared checkpoint
folder, which cuts lineage and survives the loss of executors. The written edges say whether
they moved, and the graph is done when neither step moves any.

Vertex ids may be any orderable type (integers, strings); a component is labelled with
its smallest member. Ids that aren't integers are numbered in their order first, so that the
rounds shuffle and write short numbers instead of long texts. The tables grow with the graph, so
all joins are merge joins: none passes a side through the driver to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adpulse.workspace import materialize, shared_dir

DEFAULT_MAX_ROUNDS = 100


def _orient(edges: DataFrame) -> DataFrame:
    """Distinct (hi, lo) pairs with hi >= lo; a self-loop stays as (v, v) so that the
    oriented table also lists every vertex of the input."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return e.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()


def _stored(df: DataFrame) -> DataFrame:
    """Written to the shared folder and read back, which cuts lineage."""
    return materialize(df, df.sparkSession, "components")


def _smallest(e: DataFrame) -> DataFrame:
    """(key, m): the smallest smaller neighbour of every vertex that has one.

    The key is wrapped in a struct so that a join on it deals these rows anew. Otherwise it
    would keep the aggregate's partitions, and Spark can't split a hot vertex there."""
    return e.groupBy("hi").agg(F.min("lo").alias("m")).select(F.struct(F.col("hi").alias("id")).alias("key"), "m")


def _merged(e: DataFrame) -> DataFrame:
    """Each edge once, marked as moved if any of its copies is."""
    return e.groupBy("hi", "lo").agg(F.max("moved").alias("moved"))


def _large_star(e: DataFrame) -> DataFrame:
    """Every vertex links its larger neighbours to the smallest vertex of its neighbourhood
    (itself included). An edge moves unless its smaller end is that vertex already."""
    keyed = e.select("hi", "lo", F.struct(F.col("lo").alias("id")).alias("key"))
    return _merged(
        keyed.join(_smallest(e).hint("merge"), "key", "left")
        .select("hi", F.coalesce("m", "lo").alias("lo"), F.col("m").isNotNull().alias("moved"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Every vertex links itself and its smaller neighbours to the smallest of them. All
    edges but those to the smallest move."""
    keyed = e.select("hi", "lo", F.struct(F.col("hi").alias("id")).alias("key"))
    other = F.col("lo") != F.col("m")
    return _merged(
        keyed.join(_smallest(e).hint("merge"), "key")
        .select(F.when(other, F.col("lo")).otherwise(F.col("hi")).alias("hi"), F.col("m").alias("lo"), other.alias("moved"))
    )


def _settle(e: DataFrame, max_rounds: int) -> DataFrame:
    """(id, component) of every vertex but the smallest of each component, for edges (hi, lo)."""
    e = e.where(F.col("hi") != F.col("lo"))
    settled = False  # whether every vertex has one smaller neighbour at most
    for _ in range(max_rounds):
        e = _stored(_large_star(e))
        if settled and e.where("moved").isEmpty():
            break
        e = _stored(_small_star(e))
        settled = e.where("moved").isEmpty()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """(id, component) for every vertex of an undirected graph.

    `edges` has columns src and dst; direction, repeats and self-loops are ignored.
    `vertices` (column id) adds isolated vertices. Raises RuntimeError if the graph has
    not converged after `max_rounds` rounds."""
    spark = edges.sparkSession
    shared_dir(spark)  # the checkpoint folder must exist before the first round
    # The input is derived once (for identity graphs that means one scan of the log): the
    # oriented table is both the first round's edges and the list of vertices.
    oriented = _stored(_orient(edges))
    ids = oriented.select(F.col("hi").alias("id")).unionByName(oriented.select(F.col("lo").alias("id")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id"))
    ids = ids.where(F.col("id").isNotNull()).distinct()
    if isinstance(ids.schema["id"].dataType, IntegralType):
        labels = _settle(oriented, max_rounds)
        return ids.join(labels.hint("merge"), "id", "left").select("id", F.coalesce("component", "id").alias("component"))

    # Stored, as numbers given anew could differ.
    numbers = _stored(ids.orderBy("id").select("id", F.monotonically_increasing_id().alias("number")))
    hi, lo = (numbers.select(F.col("id").alias(x), F.col("number").alias(f"{x}_number")).hint("merge") for x in ("hi", "lo"))
    numbered = oriented.where(F.col("hi") != F.col("lo")).join(hi, "hi").join(lo, "lo")
    labels = _settle(_stored(numbered.select(F.col("hi_number").alias("hi"), F.col("lo_number").alias("lo"))), max_rounds)
    labelled = numbers.join(labels.select(F.col("id").alias("number"), F.col("component").alias("first")).hint("merge"), "number", "left")
    names = numbers.select(F.col("number").alias("first"), F.col("id").alias("component"))
    return labelled.select("id", F.coalesce("first", "number").alias("first")).join(names.hint("merge"), "first").select("id", "component")


def component_members(cc: DataFrame) -> DataFrame:
    """(component, size, ids): the sorted member ids of each component. One row holds a
    whole component, so this suits reporting on components of moderate size; the long
    (id, component) form is the scalable one."""
    return cc.groupBy("component").agg(
        F.count("id").alias("size"), F.sort_array(F.collect_set("id")).alias("ids")
    )


def component_names(cc: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, component, name) for every vertex row of `vertices` (id, name)."""
    return vertices.select("id", "name").join(cc.hint("merge"), "id", "inner").select("id", "component", "name")


def component_circles(cc: DataFrame, vertices: DataFrame) -> DataFrame:
    """(component, ids, names): member ids and distinct non-null member names, sorted."""
    named = cc.join(vertices.select("id", "name").hint("merge"), "id", "left")
    return named.groupBy("component").agg(
        F.sort_array(F.collect_set("id")).alias("ids"),
        F.sort_array(F.collect_set("name")).alias("names"),
    )


def group_edges(groups: DataFrame, members: str = "names") -> DataFrame:
    """Star edges that link every member of a group to the group's first member. A group
    of one yields a self-edge so the member is kept as a vertex. Linear in group size."""
    first = F.get(F.col(members), 0)
    return groups.where(F.size(members) > 0).select(
        first.alias("src"), F.explode(members).alias("dst")
    ).distinct()


def cooccurrence_groups(groups: DataFrame, members: str = "names") -> DataFrame:
    """(name, component): names sharing a group are linked, transitively; a component
    is labelled with its smallest name."""
    cc = connected_components(group_edges(groups, members))
    return cc.select(F.col("id").alias("name"), "component")


def name_group_circles(groups: DataFrame, members: str = "names") -> DataFrame:
    """(component, names): each group of linked names, sorted."""
    cc = cooccurrence_groups(groups, members)
    return cc.groupBy("component").agg(F.sort_array(F.collect_set("name")).alias("names"))
