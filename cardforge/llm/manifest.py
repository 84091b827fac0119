"""A Merkle manifest of a dataset: a hash for each row, each branch and the whole, and a proof for every row.

Nodes of a level are hashed in pairs.  Levels are climbed in blocks of ``2 ** HEIGHT`` neighbours:
within a block, windows look a fixed number of rows back and ahead for the sibling of a node, and the
row of a pair's first child makes their parent.  What a block leaves is a row of the next round, so no
task holds more than a block, whatever the size of a branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardforge.llm.texts import save
from cardforge.operators.ordering import with_position

HEIGHT = 10


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of texts put end to end."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_hash(values: list[Column]) -> Column:
    """The leaf of a row: each value as its byte count, a colon and its text, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""

    def up(node, sibling):
        pair = F.when(sibling["left"], F.concat(sibling["hash"], node)).otherwise(F.concat(node, sibling["hash"]))
        return F.sha2(pair.cast("binary"), 256)

    return F.aggregate(proof, leaf, up)


def place(rows: DataFrame, order: list[str]) -> DataFrame:
    """Append ``at``, a row's place in its branch from 0, and ``size``, the rows of the branch.

    All rows are sorted and numbered together, so a large branch is spread over many tasks.
    """
    numbered = with_position(rows, ["branch", *order], "ord")
    sizes = numbered.groupBy("branch").agg(F.min("ord").alias("first"), F.count("*").alias("size"))
    # Written first, so that its size is known when Spark chooses how to join it.
    joined = numbered.join(save(rows.sparkSession, sizes, "manifest-branches"), "branch")
    return joined.withColumn("at", F.col("ord") - F.col("first")).drop("ord", "first")


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Append ``proof``, the siblings that a node and its ancestors have within their block, lowest first.

    ``node`` becomes the block's topmost node in the block's first row, and null in the others.
    """
    given = nodes.columns
    block = f"(partition by branch, shiftright(at, {HEIGHT}) order by at"
    for level in range(levels):
        # The last node of a level may have no sibling.  A level with a single node is the top.
        width, after = 1 << level, f"coalesce(lead(node, {1 << level}) over {block}), '')"
        before = f"lag(node, {width}) over {block})"
        nodes = nodes.selectExpr(
            *[c for c in nodes.columns if c != "node"],
            f"case when at % {width} = 0 and size > {width} then if(at & {width} = 0, {after}, {before}) end as sibling{level}",
            f"case when at % {2 * width} = 0 then if(size > {width}, sha2(concat(node, {after}), 256), node) end as node",
        )
    # The sibling of an ancestor stands in the first row below that ancestor.
    siblings = ", ".join(
        f"struct(last(sibling{k}, true) over {block} rows unbounded preceding) as hash, at & {1 << k} != 0 as left)" for k in range(levels)
    )
    return nodes.selectExpr(*given, f"array({siblings}) as proof").withColumn("proof", F.expr("filter(proof, s -> s.hash is not null)"))


def grow(leaves: DataFrame) -> list[tuple[DataFrame, int]]:
    """Rounds from the leaves to one node for each branch: nodes, and how many levels lie above them in their blocks."""
    nodes, rounds = leaves, []
    while True:
        largest = nodes.agg(F.max("size")).first()[0] or 0
        rounds.append((nodes, min(HEIGHT, max(0, largest - 1).bit_length())))
        if largest <= 1:
            return rounds
        tops = climb(*rounds[-1]).where("node is not null").selectExpr(
            "branch", f"shiftright(at, {HEIGHT}) as at", f"shiftright(size + {(1 << HEIGHT) - 1}, {HEIGHT}) as size", "node"
        )
        nodes = save(leaves.sparkSession, tops, "manifest-nodes")


def descend(rounds: list[tuple[DataFrame, int]], above: DataFrame) -> DataFrame:
    """The lowest nodes with whole proofs; ``above`` has for each branch what its topmost node needs."""
    found = rounds[-1][0].join(above, "branch")
    passed = [c for c in above.columns if c not in ("branch", "proof")]
    for nodes, levels in reversed(rounds[:-1]):
        upper = found.selectExpr("branch", "at as block", "proof as upper", *passed)
        found = climb(nodes.withColumn("block", F.shiftright("at", HEIGHT)), levels).join(upper, ["branch", "block"])
        found = found.withColumn("proof", F.concat("proof", "upper")).drop("upper", "block")
    return found


def build_manifest(rows: DataFrame, hashed: list[str], branch: str, order: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``leaf``, ``subroot``, ``root`` and ``proof`` of each row.

    ``leaf`` hashes the columns ``hashed``.  Leaves with the same value of ``branch`` form a tree in
    ascending ``order``, and the roots of these trees, ordered by that value, form the tree of the whole.
    Nulls come first in both orders; a null is hashed unlike an empty text.  Rows with equal ``order`` are
    placed by their leaves, repeated rows have a leaf each, and no rows give no rows.  ``proof`` lists the
    siblings from the leaf to the root, with ``left`` where one stands left; an empty ``hash`` stands for
    the missing sibling of a last node.
    """
    spark = rows.sparkSession
    leaves = rows.select(
        F.struct(*keep).alias("row"),
        # Nulls sort before every text, the empty one too.
        F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit("")).alias("branch"),
        F.col(order).alias("place"),
        row_hash([F.col(c) for c in hashed]).alias("leaf"),
    )
    placed = place(save(spark, leaves, "manifest-leaves"), ["place", "leaf"]).drop("place")
    branches = grow(save(spark, placed.withColumn("node", F.col("leaf")), "manifest-places"))
    subroots = branches[-1][0].select(F.lit("").alias("branch"), F.col("branch").alias("name"), "node", F.col("node").alias("subroot"))
    whole = grow(save(spark, place(subroots, ["name"]), "manifest-subroots"))
    nothing = F.expr("cast(array() as array<struct<hash:string,left:boolean>>)")
    root = whole[-1][0].select("branch", F.col("node").alias("root"), nothing.alias("proof"))
    above = descend(whole, root).select(F.col("name").alias("branch"), "subroot", "root", "proof")
    found = descend(branches, save(spark, above, "manifest-roots"))
    return found.select("row.*", "leaf", "subroot", "root", "proof")
