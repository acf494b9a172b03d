"""Build training conversations from reply trees by enumerating and ranking branches, then formatting the best.

A messages table has the columns `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.chat_template import ChatTemplate
from tripmart.llm.frames import Steps, store, text_or_empty
from tripmart.operators.ordering import with_row_number


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert a flat log of `conv_id`, `turn`, `role` and `text` to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Ties on `turn` are broken by role and text, and null turns
    sort last.
    """
    sort_order = [
        F.asc_nulls_last("turn"),
        text_or_empty("role"),
        text_or_empty("text"),
    ]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_order))
    messages = turns.select(
        F.col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        "role",
        "text",
    )
    parent_id = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return messages.withColumns(
        {"parent_id": parent_id, "score": F.lit(None).cast("double")}
    )


def format_best_branches(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closing: bool = False,
) -> DataFrame:
    """Format each tree's top `branches` root-to-leaf paths as conversations, or all paths if `branches` is None.

    Returns `tree_id`, `leaf_id`, `rank` (1-based), `score`, `n_turns`, `formatted` and `loss_spans`. Loss spans
    give the `start` and `end` of each text from `trained_roles` as 0-based code point offsets, and include the
    closing marker if `train_on_closing` is set.

    A branch's score is the mean of its message scores, taken to nine decimal places. Null and non-finite scores
    are ignored, and unscored branches rank last. Ties go to the longer branch, then to the lower leaf id.

    A message with a null or missing parent is a root. Messages in or below a cycle have no root and produce no
    conversation. Rows with the same id are deduplicated, keeping the highest score. A null role or text is treated
    as empty, and null is a valid tree or message id. Other columns are ignored. Trees may be of any size, but each
    branch is collected into a single value and must fit in a task.
    """
    nodes = store(_deduplicate_messages(messages), "messages")
    with Steps(messages.sparkSession, "branches") as workspace:
        paths = workspace.save(_build_leaf_paths(nodes, workspace))
        top_leaves = workspace.save(_ranked_leaves(paths, nodes, branches))
        turns = store(paths.join(top_leaves, "leaf"), "turns")
    turns = turns.join(nodes.select("node", "role", "text"), "node")
    return _format_conversations(turns, template, trained_roles, train_on_closing)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    def build_node_key(id_column: str) -> Column:
        return F.struct(
            "tree_id",
            F.col(id_column).cast(messages.schema["message_id"].dataType).alias("id"),
        )

    content = F.struct(
        F.col("score").try_cast("decimal(28,9)").alias("score"),
        F.when(F.isnotnull("parent_id"), build_node_key("parent_id")).alias("parent"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    keyed_messages = messages.select(
        build_node_key("message_id").alias("node"), content.alias("content")
    )
    return (
        keyed_messages.groupBy("node")
        .agg(F.max("content").alias("content"))
        .select("node", "content.*")
    )


def _build_leaf_paths(nodes: DataFrame, workspace: Steps) -> DataFrame:
    """Pair each `leaf` with every `node` on its path to the root and that node's `height` above the leaf.

    Uses pointer jumping: `jumps` maps each node to its ancestor `stride` levels up. Each self-join doubles the
    stride, so a depth of n takes log n iterations. The jump count stalls above zero only if there is a cycle.
    """
    edges = nodes.select("node", F.col("parent").alias("ancestor"))
    jumps = workspace.save(
        edges.join(
            nodes.select(F.col("node").alias("ancestor")), "ancestor", "left_semi"
        )
    )
    leaves = nodes.join(
        jumps.select(F.col("ancestor").alias("node")).distinct(), "node", "left_anti"
    )
    paths = workspace.save(
        leaves.select(
            F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")
        )
    )
    stride = 1
    previous_count = None
    jump_count = jumps.count()
    while jump_count not in (0, previous_count):
        ancestors = paths.join(jumps, "node").select(
            "leaf", "ancestor", F.col("height") + stride
        )
        paths = paths.union(workspace.save(ancestors.toDF(*paths.columns)))
        first_hops = jumps.select(
            F.col("node").alias("origin"), F.col("ancestor").alias("node")
        )
        jumps = workspace.save(
            first_hops.join(jumps, "node").select(
                F.col("origin").alias("node"), "ancestor"
            )
        )
        stride = 2 * stride
        previous_count = jump_count
        jump_count = jumps.count()
    return paths.join(jumps.select(F.col("node").alias("leaf")), "leaf", "left_anti")


def _ranked_leaves(
    paths: DataFrame, nodes: DataFrame, branches: int | None
) -> DataFrame:
    """Return each tree's top-ranked leaves. Ranking is range-partitioned to spread large trees across tasks."""
    branch_scores = (
        paths.join(nodes.select("node", "score"), "node")
        .groupBy("leaf")
        .agg(F.avg("score").alias("score"), F.count("*").alias("n_turns"))
    )
    sort_order = [F.desc("score"), F.desc("n_turns"), "leaf.id"]
    numbered = with_row_number(
        branch_scores.withColumn("tree_id", F.col("leaf.tree_id")),
        sort_order,
        within=["tree_id"],
    )
    ranked = numbered.select(*branch_scores.columns, F.col("position").alias("rank"))
    return ranked if branches is None else ranked.filter(F.col("rank") <= branches)


def _format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    train_on_closing: bool,
) -> DataFrame:
    header = template.header(F.col("role"))
    rendered_turns = turns.withColumn(
        "written",
        F.concat(header, template.escape(F.col("text")), F.lit(template.closing)),
    )
    cumulative_window = (
        Window.partitionBy("leaf")
        .orderBy(F.desc("height"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = rendered_turns.withColumn(
        "end", F.sum(F.length("written")).over(cumulative_window)
    )

    end = F.col("end")
    loss_span = F.struct(
        (end - F.length("written") + F.length(header)).alias("start"),
        (end if train_on_closing else end - len(template.closing)).alias("end"),
    )
    conversations = turns_with_offsets.groupBy("leaf", "rank", "score", "n_turns").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "written")))["written"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(list(trained_roles)), loss_span))
        ).alias("loss_spans"),
    )
    return conversations.select(
        "leaf.tree_id",
        F.col("leaf.id").alias("leaf_id"),
        "rank",
        F.col("score").cast("double"),
        "n_turns",
        "formatted",
        "loss_spans",
    )
