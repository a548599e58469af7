"""Turning reply trees into training conversations, in built-in functions only.

A *message* is (conv_id, message_id, parent_id, role, text, score). Every path from a root to a leaf
is a branch, and the best branches of each tree become conversations in the ChatML layout.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meander.llm.spans import extract_substrings, let, running, text_range
from meander.operators.ordering import with_running_totals, top_per_group
from meander.operators.skew import attach, find_large_groups
from meander.session import get_max_rows_per_key
from meander.sources.scratch import Stored, store

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "rank_no", "leaf_id", "score", "n_turns"]
# Up to this many messages, each looks itself up in the list of a branch's ids.
_SMALL_TREE_THRESHOLD = 1024


def escape_special_tokens(text: Column) -> Column:
    """The text without any ``<|``. Other text changes only where it looks like an escape itself."""
    guarded = F.regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;")
    return F.replace(guarded, F.lit("<|"), F.lit("&lt;|"))


def unescaped(text: Column) -> Column:
    for entity, char in (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Messages from rows (conv_id, turn, role, text), in which each answers the one before.

    Null turns come last, and ties go by role and text. A repeated row is a turn of its own. A
    conversation too long for one task is numbered in slices.
    """
    said = turns.select("conv_id", "turn", "role", "text")
    shapes = (
        said.groupBy("conv_id", "turn")
        .count()
        .groupBy("conv_id")
        .agg(
            (F.sum("count") > get_max_rows_per_key(turns.sparkSession)).alias(
                "is_long"
            ),
            (F.max("count") > 1).alias("has_ties"),
        )
    )
    unusual = store(shapes.where("is_long OR has_ties"), long=F.count_if("is_long"))
    long = (
        unusual.where(F.col("is_long"))
        if unusual.metrics["long"]
        else unusual.emptied()
    )

    # Texts are sort keys only where they decide, so a reader of just the ids doesn't shuffle them.
    deciding = {
        f"tied_{name}": F.when(F.col("has_ties"), F.col(name))
        for name in ("role", "text")
    }
    keyed = attach(said, unusual.select("conv_id", "has_ties"), ["conv_id"], "left")
    order = [F.asc_nulls_last(name) for name in ("turn", *deciding)]
    numbered = with_running_totals(
        keyed.withColumns(deciding),
        ["conv_id"],
        order,
        {"turns": F.lit(1)},
        long.select("conv_id"),
    )
    return numbered.withColumnRenamed("running_turns", "message_id").selectExpr(
        *_MESSAGE_KEYS,
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, rank_no, leaf_id, score, n_turns, formatted, loss_mask) of the best branches.

    A branch's score is the mean of its messages'; ties go to the longer branch, then to the smaller
    leaf id. ``loss_mask`` has the (start, end) of each assistant text, in code points. A tree may
    be of any size, but each chosen branch becomes one row and must fit in a task.

    A null role or text is empty, and a null or NaN score is 0. A message whose parent is absent is
    a root; one that leads into a cycle has no root and is in no branch. Rows without both ids are
    ignored, and of rows with the same ids the best scored stands. Other columns are ignored.

    The messages are read twice: without their texts to choose the branches, then to fill them.
    """
    messages = _fill_defaults(messages)
    outline = store(_deduplicate_messages(messages.drop("role", "text")))
    links = store(_build_parent_links(outline))
    paths, jumps = _resolve_root_paths(links)

    parents = links.frame.selectExpr("conv_id", "above AS message_id").distinct()
    # An anti join on the paths themselves would be repeated for each doubling in their union.
    childless = links.frame.select(_MESSAGE_KEYS).join(parents, _MESSAGE_KEYS, "anti")
    leaves = paths.join(childless, _MESSAGE_KEYS).selectExpr(
        "conv_id",
        "message_id AS leaf_id",
        "total / length AS score",
        "length AS n_turns",
    )
    order = [F.desc("score"), F.desc("n_turns"), "leaf_id"]
    chosen = store(top_per_group(leaves, ["conv_id"], order, branches)).frame

    conversations = _collect_turns(
        _expand_branch_messages(chosen, jumps), messages, outline
    )
    return conversations.select(
        *_BRANCH_COLUMNS, F.inline(F.array(_render_turns(F.col("turns"))))
    )


def parse_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation, as they were given."""
    pattern = rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E\n"
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(pattern), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescaped(role).alias("role"), unescaped(text).alias("text")
        ),
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, as they were given."""
    return F.transform(extract_substrings(formatted, loss_mask), unescaped)


def _fill_defaults(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        *_MESSAGE_KEYS,
        "parent_id",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "nanvl(coalesce(double(score), 0D), 0D) AS score",
    ).dropna(subset=_MESSAGE_KEYS)


def _deduplicate_messages(messages: DataFrame, *tie_breaks: str) -> DataFrame:
    """One row for each message id."""
    order = [F.desc("score"), "parent_id", *tie_breaks]
    return top_per_group(messages, _MESSAGE_KEYS, order, 1).drop("rank_no")


def _build_parent_links(messages: Stored) -> DataFrame:
    """Paths of one message each: (conv_id, message_id, above, length, total)."""
    replies = messages.frame.select(*_MESSAGE_KEYS, "parent_id", "score")
    present = messages.renamed(
        conv_id="conv_id", parent_id="message_id", above="message_id"
    )
    linked = attach(replies, present, ["conv_id", "parent_id"], "left")
    return linked.selectExpr(*_MESSAGE_KEYS, "above", "1L AS length", "score AS total")


def _resolve_root_paths(links: Stored) -> tuple[DataFrame, list[Stored]]:
    """Every message's path to its root, and for each k, its ancestor 2^k above as a *jump*.

    A path is its length and total score, with the message ``above`` it unless it has reached a
    root. Each self-join appends to an open path the path of that message, which doubles its length.
    """
    is_open = F.col("above").isNotNull()
    finished, jumps, level = [], [], links
    while True:
        climbing = level.where(is_open)
        known = links.derived(reduce(DataFrame.unionByName, finished, level.frame))
        finished.append(level.frame.where(~is_open))
        # If no path has reached a root in a doubling, those that are still open run in cycles.
        if level.metrics.get("open") in (0, level.rows):
            return reduce(DataFrame.unionByName, finished), jumps
        jumps.append(climbing.select(*_MESSAGE_KEYS, "above"))
        upper = known.renamed(
            conv_id="conv_id",
            above="message_id",
            beyond="above",
            rest="length",
            gain="total",
        )
        doubled = attach(climbing.frame, upper, ["conv_id", "above"]).selectExpr(
            *_MESSAGE_KEYS,
            "beyond AS above",
            "length + rest AS length",
            "total + gain AS total",
        )
        level = store(doubled, open=F.count("above"))


def _expand_branch_messages(branches: DataFrame, jumps: list[Stored]) -> DataFrame:
    """Add each message of a branch and its depth. Any distance is one sum of distinct jumps."""
    members = branches.selectExpr("*", "leaf_id AS message_id", "n_turns AS depth")
    for power, jump in reversed(list(enumerate(jumps))):
        here = F.struct("message_id", "depth")
        there = F.expr(f"struct(above AS message_id, depth - {2**power} AS depth)")
        both = F.when(F.col("above").isNull(), F.array(here)).otherwise(
            F.array(here, there)
        )
        members = members.join(jump.for_join(), _MESSAGE_KEYS, "left")
        members = members.select(*branches.columns, F.inline(both))
    return members


def _collect_turns(
    members: DataFrame, messages: DataFrame, outline: Stored
) -> DataFrame:
    """Each branch with its ``turns`` in order.

    The texts of a small tree are shuffled once, by tree, or not at all if they arrive that way.
    Those of a large one are joined message by message, and only the chosen move on to a branch.
    """

    def by_branch(rows: DataFrame, *fields: str) -> DataFrame:
        in_order = F.sort_array(F.collect_list(F.struct("depth", *fields)))
        return rows.groupBy(_BRANCH_COLUMNS).agg(in_order.alias("turns"))

    def by_tree(places: DataFrame, said: DataFrame) -> DataFrame:
        routes = by_branch(places, "message_id").withColumn(
            "turns", F.col("turns.message_id")
        )
        texts = _deduplicate_messages(said.repartition("conv_id"), "role", "text").drop(
            "score"
        )
        depth = F.array_position("turns", F.col("message_id"))
        placed = texts.join(routes.hint("merge"), "conv_id").withColumn("depth", depth)
        return by_branch(placed.where("depth > 0"), "role", "text")

    def by_message(places: DataFrame, said: DataFrame) -> DataFrame:
        texts = _deduplicate_messages(said, "role", "text").drop("score")
        return by_branch(
            places.join(texts.hint("merge"), _MESSAGE_KEYS), "role", "text"
        )

    large = find_large_groups(
        outline,
        ["conv_id"],
        min(_SMALL_TREE_THRESHOLD, get_max_rows_per_key(members.sparkSession)),
    )
    if not large.rows:
        return by_tree(members, messages)
    sides = store(members), messages
    of_small, of_large = (
        [attach(side, large, ["conv_id"], how) for side in sides]
        for how in ("anti", "semi")
    )
    return by_tree(*of_small).unionByName(by_message(*of_large))


def _render_turns(turns: Column) -> Column:
    """(formatted, loss_mask) of an array of turns."""
    footer = f"{TURN_END}\n"

    def piece(turn: Column) -> Column:
        role = F.replace(
            escape_special_tokens(turn["role"]), F.lit("\n"), F.lit("&#10;")
        )
        return F.struct(
            F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
            escape_special_tokens(turn["text"]).alias("body"),
            (turn["role"] == "assistant").alias("is_learned"),
        )

    def body_place(part: Column, end: Column) -> Column:
        stop = end - len(footer)
        return F.when(
            part["is_learned"], text_range(stop - F.length(part["body"]), stop)
        )

    def joined(parts: Column) -> Column:
        whole = F.transform(
            parts, lambda part: F.concat(part["header"], part["body"], F.lit(footer))
        )
        ends = running(F.transform(whole, lambda text: F.length(text)))
        mask = F.array_compact(F.zip_with(parts, ends, body_place))
        return F.struct(
            F.array_join(whole, "").alias("formatted"), mask.alias("loss_mask")
        )

    return let(F.transform(turns, piece), joined)
