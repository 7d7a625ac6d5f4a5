"""Turning reply trees into conversations to train on, in DataFrame functions alone."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import has_rows, stored

_RANKING_SALTS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Inside roles and texts, backslashes are doubled and a backslash is put after the first character
    of every control string: the three markers and the `reserved` strings. So no text can pose as a
    marker, and the original can always be restored.
    """

    turn_start: str = "<s>"
    role_end: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in self._markers + self.reserved
        ):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )
        openings = {marker[0] for marker in self._markers}
        if any(openings & set(marker[1:]) for marker in self._markers):
            raise ValueError(
                "a character that starts a marker must not occur later in one"
            )
        if (
            sum(
                one.startswith(other)
                for one in self._markers
                for other in self._markers
            )
            > 3
        ):
            raise ValueError("no marker may start with another")

    @property
    def _markers(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end)

    def escape(self, text: Column) -> Column:
        """Make the control strings in a text harmless."""
        controls = "|".join(map(re.escape, self._markers + self.reserved))
        return F.regexp_replace(text, rf"(?s)(?=\\|{controls})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The `role` and `text` of each turn of a formatted conversation."""
        start, middle, end = map(re.escape, self._markers)
        turn = F.lit(f"(?s){start}(.*?){middle}(.*?){end}")
        roles, texts = (
            F.transform(
                F.regexp_extract_all(formatted, turn, part), lambda x: self.unescape(x)
            )
            for part in (1, 2)
        )
        return F.arrays_zip(roles.alias("role"), texts.alias("text"))

    def read_loss_text(self, formatted: Column, spans: Column) -> Column:
        """All text under the loss mask, unescaped, with nothing between the spans."""
        parts = F.transform(
            spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
        )
        return self.unescape(F.array_join(parts, ""))


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format the best root-to-leaf paths of each reply tree, each as one conversation.

    A message whose parent is null or absent is a root. Messages on or below a cycle reach no root
    and are left out. A path's score is the mean of its scores that are not null; paths without any
    rank last, and ties go to the smaller `leaf_id`. A null role or text has no characters, and
    texts of any length stay whole. Rows with a null `conv_id` or `message_id` are left out. Of rows
    with the same ids, the smallest by parent, role, text and score counts. Other columns are
    ignored, and no rows give no rows.

    Args:
        messages: Rows of `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`.
        branches: How many paths to take from each tree, or None for all.
        template: How turns are marked.
        trained_role: The loss mask covers the texts of this role, and no markers.

    Returns:
        For each chosen path: `conv_id`, `leaf_id`, `score`, the `formatted` text, and `loss_spans`,
        each a `start` (from 0) and a `length` in code points of that text.
    """
    if branches is not None and branches < 1:
        raise ValueError("branches must be at least 1")
    content = F.struct(
        "parent_id", "role", "text", F.col("score").cast("double").alias("score")
    )
    messages = stored(
        messages.dropna(subset=["conv_id", "message_id"])
        .groupBy("conv_id", "message_id")
        .agg(F.min(content).alias("content"))
        .select("conv_id", "message_id", "content.*")
    )
    steps = _find_leaf_ancestors(messages)
    chosen = stored(_select_best_paths(steps, messages, branches))
    turns = steps.join(chosen, ["conv_id", "leaf_id"]).join(
        messages.select("conv_id", "message_id", "role", "text"),
        ["conv_id", "message_id"],
    )
    return _format_paths(turns, template, trained_role)


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Make rows of `conv_id`, `turn`, `role` and `text` into trees where each answers the last.

    Every row is a message, repeated or not. Null turns come last, and ties go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    texts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    return (
        turns.select("conv_id", "turn", *texts)
        .select(
            "conv_id", F.row_number().over(order).alias("message_id"), "role", "text"
        )
        .withColumn("parent_id", F.nullifzero(F.col("message_id") - 1))
        .withColumn("score", F.lit(None).cast("double"))
    )


def _find_leaf_ancestors(messages: DataFrame) -> DataFrame:
    """Each `message_id` above each `leaf_id`, with its `height` over it and whether it `is_root`.

    A self-join doubles the distance that `jumps` spans, and a join with it doubles the known part
    of every path, so the passes grow with the logarithm of the depth.
    """
    keys = ["conv_id", "message_id"]
    ids = messages.select(keys)
    replies = stored(
        messages.select(*keys, F.col("parent_id").alias("above")).join(
            ids.toDF("conv_id", "above"), ["conv_id", "above"], "left_semi"
        )
    )
    answered = replies.select("conv_id", F.col("above").alias("message_id")).distinct()
    leaves = ids.join(answered, keys, "left_anti")
    steps = stored(
        leaves.withColumns({"leaf_id": F.col("message_id"), "height": F.lit(0)})
    )
    longest = replies.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    jumps, distance = replies, 1
    while distance <= longest and has_rows(jumps):
        higher = steps.join(jumps, keys).withColumns(
            {"message_id": F.col("above"), "height": F.col("height") + distance}
        )
        steps = steps.unionByName(stored(higher.drop("above")))
        distance *= 2
        if distance <= longest:
            onward = jumps.select(*keys, "above").toDF("conv_id", "above", "beyond")
            doubled = jumps.join(onward, ["conv_id", "above"])
            jumps = stored(doubled.select(*keys, F.col("beyond").alias("above")))
    marked = steps.join(replies, keys, "left").withColumn(
        "is_root", F.col("above").isNull()
    )
    return stored(marked.drop("above"))


def _select_best_paths(
    steps: DataFrame, messages: DataFrame, branches: int | None
) -> DataFrame:
    """The `leaf_id` and `score` of the best paths that reach a root."""
    scores = messages.select("conv_id", "message_id", "score")
    # Decimals add up alike in any order, so ties do not depend on the partitioning.
    mean = F.avg(F.col("score").try_cast("decimal(28,12)")).cast("double")
    paths = (
        steps.join(scores, ["conv_id", "message_id"])
        .groupBy("conv_id", "leaf_id")
        .agg(mean.alias("score"), F.bool_or("is_root").alias("is_whole"))
        .where("is_whole")
        .drop("is_whole")
    )
    if branches is None:
        return paths
    # A huge tree is thinned out in parts before its best paths meet in one task.
    for parts in ([F.pmod(F.xxhash64("leaf_id"), F.lit(_RANKING_SALTS))], []):
        order = Window.partitionBy("conv_id", *parts).orderBy(
            F.desc_nulls_last("score"), "leaf_id"
        )
        ranked = paths.withColumn("rank", F.row_number().over(order))
        paths = ranked.where(F.col("rank") <= branches).drop("rank")
    return paths


def _format_paths(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Join the turns of each path, noting where the trained texts come to lie."""
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    head = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    order = Window.partitionBy("conv_id", "leaf_id").orderBy(F.desc("height"))
    text_end = F.sum(F.length("piece")).over(order) - len(template.turn_end)
    span = F.struct((text_end - F.col("length")).alias("start"), "length")
    step = F.struct((-F.col("height")).alias("order"), "piece", "span")
    return (
        turns.withColumn("text", text)
        .withColumn("piece", F.concat(head, "text", F.lit(template.turn_end)))
        .withColumn("length", F.length("text").cast("long"))
        .withColumn("span", F.when(F.col("role") == trained_role, span))
        .groupBy("conv_id", "leaf_id", "score")
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .select(
            "conv_id",
            "leaf_id",
            "score",
            F.array_join("steps.piece", "").alias("formatted"),
            F.array_compact("steps.span").alias("loss_spans"),
        )
    )
