"""Chat formatting by quotation linking, using only built-in Spark functions.

Replies in email and forum threads quote their parent in lines prefixed with one ">" per quote
level. Quoted passages are normalised, hashed and joined to the messages they first appeared in. The
resulting reply tree is traversed depth first, with the quotes stripped.

No step collects a whole conversation into one task, so conversation length is unbounded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import (
    broadcast_if_few_rows,
    join_spread,
    prevent_broadcast,
    union_all,
)
from claimloom.operators.ranking import with_row_index
from claimloom.operators.staging import stage

# A normalised line or sentence shorter than this is only matched if it is a whole passage.
MIN_QUOTE_CHARS = 12

SIBLINGS_PER_BLOCK = 10_000

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"
# Matches a quoted line or an attribution line such as "On Monday, Kim wrote:".
_QUOTE_LINE_PATTERN = r"(?md)^(?:[ \t]*>.*\n?|.*\bwrote:[ \t]*\n\s*?(?=[ \t]*>))"
_MAX_TURN = (1 << 63) - 1


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Arrange messages (conv_id, integer turn, role, text) in reply order and strip their quotes.

    Returns conv_id, position (zero-based), depth, turn, role, text, parent_turn and quotes, which
    lists the best-matching earlier turn in the conversation for each quote level. Matching ignores
    case, punctuation and line wrapping, and a single line or sentence is enough to match.

    A message's parent is the source turn of its shallowest matched quote, falling back to the
    previous message. Replies follow their parent depth first, ordered by turn. Ties between quoted
    turns go to the later one.

    Duplicate rows are dropped. Distinct messages sharing a turn are ordered by role and a hash of
    the text, and quotes of that turn link to the first. Null turns sort last, null conv_ids form
    their own conversation, and null text is treated as empty. Other columns are ignored.
    """
    rows = messages.select(
        "conv_id",
        "turn",
        "role",
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\r\n?", "\n").alias("text"),
    ).selectExpr(
        "*",
        f"coalesce(turn, {_MAX_TURN}) AS time",
        "unhex(md5(to_json(struct(conv_id, turn, role, text)))) AS message",
    )
    deduplicated = stage(rows.select("conv_id", "time", "role", "message").distinct())
    indexed = stage(
        with_row_index(deduplicated, "conv_id", ["time", "role", "message"], "number")
    )
    tree = stage(_build_reply_tree(indexed, _find_quoted_turns(rows)))
    positions = _left_join_by_conversation(
        tree, broadcast_if_few_rows(_order_depth_first(tree)), "number"
    ).selectExpr(
        "message",
        "coalesce(position, number) AS position",
        "coalesce(depth, number) AS depth",
        f"nullif(parent_time, {_MAX_TURN}) AS parent_turn",
        "coalesce(quotes, array()) AS quotes",
    )
    unquoted_text = F.btrim(
        F.regexp_replace("text", _QUOTE_LINE_PATTERN, ""), F.lit("\n")
    )
    unquoted_messages = rows.withColumn("text", unquoted_text).dropDuplicates(
        ["message"]
    )
    return unquoted_messages.join(prevent_broadcast(positions), "message").select(
        "conv_id", "position", "depth", "turn", "role", "text", "parent_turn", "quotes"
    )


def _pieces(rows: DataFrame) -> DataFrame:
    """Split each message into hashed passages, lines and sentences, tagged with their quote level.

    A passage is a run of consecutive lines at the same level. Level 0 is unquoted text.
    """
    lines = F.split("text", "\n")
    prefixes = F.transform(
        lines, lambda line: F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
    )
    passages = """transform(starts, (start, i) -> named_struct(
        'level', levels[start],
        'passage', array_join(
            slice(bodies, start + 1, coalesce(get(starts, i + 1), size(bodies)) - start), '\n')))"""
    passage = F.col("passage")
    parts = F.array_union(F.split(passage, "\n"), F.split(passage, r"[.!?]\s+|\n\n"))
    normalised = F.trim(F.regexp_replace(F.lower("part"), r"[^\p{L}\p{N}]+", " "))
    return (
        rows.select(
            "conv_id",
            "time",
            "message",
            F.transform(
                prefixes, lambda prefix: F.regexp_count(prefix, F.lit(">"))
            ).alias("levels"),
            F.transform(
                lines, lambda line: F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")
            ).alias("bodies"),
        )
        .withColumn("starts", F.expr("sequence(0, size(levels) - 1)"))
        .withColumn(
            "starts", F.expr("filter(starts, i -> i = 0 OR levels[i] <> levels[i - 1])")
        )
        .selectExpr("conv_id", "time", "message", f"inline_outer({passages})")
        .select(
            "*",
            F.posexplode_outer(F.array_union(F.array(passage), parts)).alias(
                "at", "part"
            ),
        )
        .select(
            "conv_id", "time", "message", "level", "at", F.explode(F.array(normalised))
        )
        .filter(
            F.length("col") >= F.when(F.col("at") == 0, 1).otherwise(MIN_QUOTE_CHARS)
        )
        .selectExpr(
            "time",
            "message",
            "level",
            "length(col) AS chars",
            "xxhash64(conv_id, col) AS piece",
        )
    )


def _find_quoted_turns(rows: DataFrame) -> DataFrame:
    """Return (message, quotes) for each message that quotes an earlier turn."""
    fragments = stage(_pieces(rows), "zstd")
    source_turns = (
        fragments.filter("level = 0").groupBy("piece").agg(F.min("time").alias("turn"))
    )
    quoted = fragments.filter("level > 0")
    return (
        join_spread(
            quoted, prevent_broadcast(source_turns), ["piece"], where="turn < time"
        )
        .groupBy("message", "level", "turn")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message", "level")
        .agg(F.expr("max_by(turn, struct(chars, turn)) AS turn"))
        .groupBy("message")
        .agg(F.expr("sort_array(collect_list(struct(level, turn))) AS quotes"))
    )


def _build_reply_tree(indexed: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each message's quotes and its parent's number and time. The root has parent -1."""
    first_per_turn = indexed.groupBy("conv_id", F.col("time").alias("quoted")).agg(
        F.min("number").alias("origin")
    )
    # Messages without quotes use their own turn as the join key to avoid skew.
    with_quotes = indexed.join(prevent_broadcast(quotes), "message", "left").withColumn(
        "quoted", F.expr("coalesce(quotes[0].turn, time)")
    )
    with_parents = _left_join_by_conversation(
        with_quotes, prevent_broadcast(first_per_turn), "quoted"
    ).withColumn("parent", F.expr("if(quotes IS NULL, number - 1, origin)"))
    parent_times = indexed.selectExpr(
        "conv_id", "number AS parent", "time AS parent_time"
    )
    return _left_join_by_conversation(
        with_parents, broadcast_if_few_rows(parent_times), "parent"
    ).select("conv_id", "number", "message", "parent", "parent_time", "quotes")


def _order_depth_first(tree: DataFrame) -> DataFrame:
    """Return conv_id, number, position and depth for branching conversations.

    Linear conversations are already in order and are skipped. An Euler tour enters and exits each
    message once. Each step points to its predecessor, and pointer doubling computes prefix sums of
    the entries and exits in a logarithmic number of joins (Tarjan and Vishkin, "An efficient
    parallel biconnectivity algorithm", 1985).
    """
    tour = stage(_build_euler_tour(tree))
    finished = []
    jump_length = 1
    max_steps = tour.agg(F.max("steps")).first()[0] or 0
    while jump_length < max_steps:
        predecessors = tour.drop("steps").toDF(
            "conv_id", "before", "further", "entered", "exited"
        )
        doubled = stage(
            _left_join_by_conversation(
                tour, broadcast_if_few_rows(predecessors), "before"
            ).selectExpr(
                "conv_id",
                "step",
                "if(further >= 0, further, -1 - step) AS before",
                "entries + coalesce(entered, 0) AS entries",
                "exits + coalesce(exited, 0) AS exits",
                "steps",
            )
        )
        jump_length *= 2
        finished.append(doubled.filter(F.col("steps") <= jump_length))
        tour = doubled.filter(F.col("steps") > jump_length)
    entry_steps = union_all([tour, *finished]).filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "conv_id",
        "step DIV 2 AS number",
        "entries - 1 AS position",
        "entries - exits - 1 AS depth",
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build an Euler tour in which step 2n enters message n and step 2n + 1 exits it.

    `before` is the preceding step, and is negative for the first step.
    """
    branching = (
        tree.groupBy("conv_id")
        .agg(
            F.expr("2 * count(*) AS steps"),
            F.expr("any(parent <> number - 1) AS branches"),
        )
        .filter("branches")
    )
    nodes = join_spread(
        tree, broadcast_if_few_rows(stage(branching)), ["conv_id"], null_safe=True
    )
    nodes = nodes.selectExpr(
        "conv_id",
        "number",
        "parent",
        "steps",
        f"number DIV {SIBLINGS_PER_BLOCK} AS block",
    )
    # Siblings are sorted within blocks; only the last of each block enters the per-parent window.
    parent_window = Window.partitionBy("conv_id", "parent")
    blocks = stage(
        nodes.groupBy("conv_id", "parent", "block")
        .agg(F.max("number").alias("last"))
        .withColumn("carried", F.lag("last").over(parent_window.orderBy("block")))
        .withColumn("youngest", F.max("last").over(parent_window))
    )
    last_children = blocks.filter("last = youngest").selectExpr(
        "conv_id", "parent AS number", "youngest"
    )
    block_window = Window.partitionBy("conv_id", "parent", "block").orderBy("number")
    nodes = _left_join_by_conversation(
        nodes, broadcast_if_few_rows(blocks.drop("youngest")), "parent", "block"
    )
    nodes = nodes.withColumn(
        "elder", F.coalesce(F.lag("number").over(block_window), "carried")
    )
    return _left_join_by_conversation(
        nodes, broadcast_if_few_rows(last_children), "number"
    ).selectExpr(
        "conv_id",
        """stack(2,
            2 * number, coalesce(2 * elder + 1, 2 * parent), 1L, 0L,
            2 * number + 1, coalesce(2 * youngest + 1, 2 * number), 0L, 1L
        ) AS (step, before, entries, exits)""",
        "steps",
    )


def _left_join_by_conversation(
    rows: DataFrame, other: DataFrame, *keys: str
) -> DataFrame:
    """Left join on conv_id and `keys`, using null-safe equality."""
    return join_spread(rows, other, ["conv_id", *keys], "left", null_safe=True)
