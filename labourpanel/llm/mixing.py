"""Mix a corpus to target weights by hierarchical budgeting.

Documents hang in a tree, usually of domain, language and source. A token budget flows down it by weight. A node
that cannot fill its share passes the shortage to its siblings, and only what they cannot take either goes to the
siblings of its ancestors. Each leaf then reads its documents in seeded epochs until its budget is spent.

The tree is a table, so there may be any number of sources. Texts are not shuffled while the leaves are few enough
to broadcast: each leaf's prefix comes down to a number of whole epochs and a hash at which the last one stops.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.llm.frames import (
    pack_columns,
    materialise_with_stats,
    add_prefix_sum,
    unpack_columns,
)
from labourpanel.session import materialise


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that names its nodes, and their weights relative to their siblings.

    A weight is looked up by the node's whole path, as in ``news/de``, then by its name. Other nodes, null among
    them, get ``default``. A weight of 0 leaves a node out.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("Weights must not be negative.")

    def name(self) -> Column:
        return (
            F.col(self.column) if isinstance(self.column, str) else self.column
        ).cast("string")

    def weight(self, path: Column) -> Column:
        pairs = (
            F.lit(part)
            for name, weight in self.weights.items()
            for part in (name, float(weight))
        )
        table = F.create_map(*pairs).cast("map<string,double>")
        names = (F.array_join(path, "/", ""), F.element_at(path, -1))
        return F.coalesce(
            *(F.try_element_at(table, name) for name in names),
            F.lit(float(self.default))
        )


def count_whitespace_tokens(text: Column) -> Column:
    """The words between white space, plus one token that ends the document. Null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long") + 1


def _allocate_child_budgets(children: DataFrame, budgets: DataFrame | int) -> DataFrame:
    """Split each parent's budget by ``weight``, raising all shares alike until those below ``capacity`` absorb it.

    ``budgets`` holds the ``budget`` of each parent's ``path``, or is that of the root. Siblings of equal weight and
    capacity are counted first. Capacities are whole numbers, so per weight a task sees no more rows than the square
    root of twice the parent's capacity, however many children it has.
    """
    alike = children.groupBy("parent", "capacity", "weight").count()
    if isinstance(budgets, DataFrame):
        alike = alike.join(budgets.withColumnRenamed("path", "parent"), "parent")
    else:
        alike = alike.withColumn("budget", F.lit(budgets).cast("long"))
    capacity = F.col("capacity") * F.col("count")
    weight = F.col("weight") * F.col("count")
    room = F.struct(F.col("capacity") / F.col("weight"), "weight", "capacity")
    up_to_here = Window.partitionBy("parent").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The tokens per unit of weight if just the siblings with less room ran short. The largest such rate is right.
    left_over = (
        F.col("budget") - F.sum(capacity).over(up_to_here.orderBy(room)) + capacity
    )
    rate = left_over / F.sum(weight).over(up_to_here.orderBy(room.desc()))
    rates = materialise_with_stats(
        alike.withColumn("rate", rate)
        .groupBy("parent")
        .agg(F.max("rate").alias("rate"))
    )
    budget = F.round(F.least(F.col("capacity"), F.col("rate") * F.col("weight"))).cast(
        "long"
    )
    return children.join(rates.side, "parent").select("path", budget.alias("budget"))


def allocate_budget(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Add the ``budget`` of each leaf, given its ``path`` of names and the ``supply`` of tokens in one epoch.

    The budgets sum to ``budget`` but for rounding, or to all that ``max_epochs`` allow if that is less.
    """
    paths = [F.slice("path", 1, depth + 1) for depth in range(len(levels))]
    wanted = leaves
    for level, path in zip(levels, paths):
        wanted = wanted.filter(level.weight(path) > 0)
    budgets = budget
    for depth, (level, path) in enumerate(zip(levels, paths)):
        nodes = wanted.groupBy(path.alias("path")).agg(
            (F.sum("supply") * max_epochs).alias("capacity")
        )
        children = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": level.weight(F.col("path"))}
        )
        budgets = _allocate_child_budgets(children, budgets)
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The chosen documents, once per ``epoch`` in which they are read, with ``n_tokens`` and their ``draw``.

    ``budget`` is in tokens; without it, it is ``budget_share`` of the corpus. A leaf reads its documents in order
    of epoch and draw, and stops at the document boundary nearest to its budget, so none is cut. The choice depends
    on the rows and the seed, not on their order or partitions.

    Null names a node like any other value. A null or empty text is one token, and a ``tokens`` count below one
    counts as one. Rows of a leaf with the same ``doc_id`` and text all count, and are chosen together. An empty
    table gives no rows. Input columns named like the new ones are replaced.
    """
    if not levels or max_epochs < 1:
        raise ValueError("Mixing needs at least one level and one epoch.")
    counted = (
        count_whitespace_tokens(F.col("text"))
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(1))
    )
    path = F.array(*(level.name() for level in levels))
    keyed = pack_columns(
        documents, path=path, identity=F.xxhash64("doc_id", "text"), n_tokens=counted
    )
    units = materialise(
        keyed.groupBy("path", "identity").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    leaves = materialise(units.groupBy("path").agg(F.sum("n_tokens").alias("supply")))
    if budget is None:
        budget = round(budget_share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    budgets = allocate_budget(leaves, levels, budget, max_epochs)
    epochs = materialise_with_stats(
        budgets.selectExpr(
            "path", "int(budget div supply) AS whole_epochs", "budget % supply AS rest"
        )
    )

    def draw(epoch: str) -> Column:
        return F.xxhash64(F.lit(seed), epoch, "identity")

    last_epoch = units.join(epochs.side.filter(F.col("rest") > 0), "path").withColumn(
        "draw", draw("whole_epochs")
    )
    ordered = add_prefix_sum(last_epoch, ["path"], "draw", F.col("n_tokens"))
    prefixes = ordered.filter(
        2 * F.col("before") + F.col("n_tokens") <= 2 * F.col("rest")
    )
    stops = materialise_with_stats(
        epochs.rows.join(
            prefixes.groupBy("path").agg(F.max("draw").alias("stop")), "path", "left"
        )
    )

    readings = F.col("whole_epochs") + F.when(
        draw("whole_epochs") <= F.col("stop"), 1
    ).otherwise(0)
    chosen = keyed.join(stops.side, "path").filter(readings > 0)
    read = chosen.withColumn("epoch", F.explode(F.sequence(F.lit(0), readings - 1)))
    return unpack_columns(
        read.withColumn("draw", draw("epoch")), "epoch", "n_tokens", "draw"
    )
