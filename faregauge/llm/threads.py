"""Rebuilding conversations from messages that quote each other, and writing them as chats. Built-in functions only.

Mail and forum archives often lack reply headers, but a reply quotes what it answers behind `>` marks. Of all
earlier messages, the one that wrote most of a quote is the parent, whoever else wrote some of the same sentences.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from faregauge.llm.spread import broadcast_if_small, spread_join, with_rank
from faregauge.operators.frames import checkpoint_eagerly, with_pushdown_barrier
from faregauge.operators.ordered import with_preceding_max

LINE_BREAK = r"\r\n?|\n"
QUOTE_MARKS = r"^[ \t>]*>"
# The end of a line such as "On Monday, Kim wrote:", in English, German, French and Spanish.
REPLY_HEADER = (
    r"(?iu)(?:^|\s)(?:wrote|writes|schrieb|a écrit|escribió)(?:\s[^:]{0,80})?:\s*$"
)
PASSAGE_END = r"[.!?]\s|\n[ \t]*+\n"
# A quote counts as that of a message if it wrote at least this share of it. Other quotes are of something else.
MIN_QUOTED_FRACTION = 1 / 3
TURNS_PER_CHAT = 64
# The columns that put messages in order, and those that name a quote.
MESSAGE_ORDER = ["sent", "message_id", "node"]
QUOTE_KEY = ["node", "level"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Thread `messages`, which have an integer `message_id`, an integer or timestamp `sent`, a `role` and a `text`.

    Returns one row per message: `conversation_id` (the id of its first message), `turn` (from 0), `depth`,
    `message_id`, `parent_id`, `role`, and `text` without quotes and their attribution lines. Turns are ordered by
    depth, then time, then id, so a reply always follows its parent.

    The outermost quote level that can be traced names the parent; so if a parent is missing from the archive, a nested
    quote leads to the grandparent. Ties go to the later message. A message that quotes nothing known starts a
    conversation. A null text is empty, a null time is the earliest, and a null id is replaced by a hash of the row.
    Repeated rows remain turns of their own. Texts of any length are read in full, other columns are ignored, and no
    rows give no rows.
    """
    parsed = checkpoint_eagerly(
        _parse_messages(messages).withColumn("node", F.monotonically_increasing_id())
    )
    links = checkpoint_eagerly(
        parsed.select("node", "message_id").join(_find_parents(parsed), "node", "left")
    )
    order = ["depth", "sent", "message_id", "node"]
    placed = checkpoint_eagerly(
        _resolve_roots(links).join(parsed.select("node", "sent", "message_id"), "node")
    )
    return (
        with_rank(placed, "conversation_id", order, "turn")
        .join(parsed.select("node", "role", "text"), "node")
        .select(
            "conversation_id",
            "turn",
            "depth",
            "message_id",
            "parent_id",
            "role",
            "text",
        )
    )


def format_chats(turns: DataFrame, turns_per_chat: int = TURNS_PER_CHAT) -> DataFrame:
    """The result of `link_replies` as ChatML: `conversation_id`, `part`, `message_ids`, `parent_ids` and `chat`.

    A longer conversation continues in further parts, so no row grows without bound. A null role is written as `user`,
    and control marks within a message are broken up.
    """
    fields = F.coalesce("role", F.lit("user")), F.col("text")
    role, content = (F.replace(field, F.lit("<|"), F.lit("< |")) for field in fields)
    written = F.concat(
        F.lit("<|im_start|>"), role, F.lit("\n"), content, F.lit("<|im_end|>\n")
    ).alias("written")
    return (
        turns.groupBy(
            "conversation_id", F.expr(f"turn div {turns_per_chat:d}").alias("part")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("turn", "message_id", "parent_id", written))
            ).alias("turns")
        )
        .select(
            "conversation_id",
            "part",
            F.col("turns.message_id").alias("message_ids"),
            F.col("turns.parent_id").alias("parent_ids"),
            F.array_join("turns.written", "").alias("chat"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Each message's own `text`, and its `passages` (`level`, `hash`, `length`), where level 0 is not quoted."""
    sent = (
        F.unix_micros("sent")
        if messages.schema["sent"].dataType == TimestampType()
        else F.col("sent")
    )
    split = messages.select(
        F.coalesce(
            F.col("message_id").cast("bigint"), F.xxhash64("sent", "role", "text")
        ).alias("message_id"),
        sent.cast("bigint").alias("sent"),
        "role",
        F.transform(
            F.split(F.coalesce("text", F.lit("")), LINE_BREAK), _parse_line
        ).alias("lines"),
    )
    lines = F.col("lines")

    def is_content(line: Column, number: Column) -> Column:
        following = F.get(lines, number + 1)
        following = F.when(
            F.trim(following["content"]) == "", F.get(lines, number + 2)
        ).otherwise(following)
        return ~(
            (following["level"] > line["level"]).eqNullSafe(True)
            & line["content"].rlike(REPLY_HEADER)
        )

    def passages_at(level: Column) -> Column:
        kept = F.transform(
            lines,
            lambda line: F.when(line["level"] == level, line["content"]).otherwise(""),
        )
        passages = F.transform(
            F.split(F.array_join(kept, "\n"), PASSAGE_END), _normalise_passage
        )
        return F.transform(
            F.array_remove(F.array_distinct(passages), ""),
            lambda form: _passage_struct(level, form),
        )

    own_text = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["content"], "\n"
    )
    return with_pushdown_barrier(
        with_pushdown_barrier(split).withColumn("lines", F.filter(lines, is_content))
    ).select(
        "message_id",
        "sent",
        "role",
        F.btrim(own_text, F.lit(" \t\n")).alias("text"),
        F.flatten(F.transform(F.array_distinct("lines.level"), passages_at)).alias(
            "passages"
        ),
    )


def _parse_line(line: Column) -> Column:
    level = F.regexp_count(F.regexp_extract(line, QUOTE_MARKS, 0), F.lit(">"))
    return F.struct(
        level.alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("content")
    )


def _passage_struct(level: Column, form: Column) -> Column:
    return F.struct(
        level.alias("level"),
        F.xxhash64(form).alias("hash"),
        F.length(form).alias("length"),
    )


def _normalise_passage(passage: Column) -> Column:
    """Only the letters and digits, so that wrapping or hyphenating a quote anew does not change it."""
    # A plain replacement takes out the spaces far faster than the pattern would.
    unspaced = F.replace(passage, F.lit(" "), F.lit(""))
    return F.lower(F.regexp_replace(unspaced, r"[^\p{L}\p{N}]+", ""))


def _find_parents(parsed: DataFrame) -> DataFrame:
    """For each `node` with a traceable quote, its `parent` node and `parent_id`.

    The latest writers of a quote's passages are scored first. That settles most quotes without pairs, however many
    messages share a passage. For the other quotes, every message that could still win is scored as well.
    """
    passages = parsed.select(*MESSAGE_ORDER, F.inline("passages")).withColumn(
        "is_own", F.col("level") == 0
    )
    originals = passages.filter("is_own").select(
        "hash", F.struct(*MESSAGE_ORDER).alias("source")
    )
    votes = checkpoint_eagerly(_candidate_sources(passages))
    leaders = checkpoint_eagerly(_top_candidates(votes, originals))
    found = leaders.select(*QUOTE_KEY, "total", "best.*")
    unsettled = leaders.filter(F.col("best") < F.col("ceiling")).select(
        *QUOTE_KEY, "best"
    )
    if n_unsettled := unsettled.count():
        quotes = votes.join(broadcast_if_small(unsettled, n_unsettled), QUOTE_KEY).join(
            parsed.select(*MESSAGE_ORDER), "node"
        )
        found = found.unionByName(_rescore_candidates(quotes, originals))
    place = F.row_number().over(
        Window.partitionBy("node").orderBy("level", F.desc("length"), F.desc("source"))
    )
    return (
        found.filter(_meets_quote_threshold("length"))
        .withColumn("place", place)
        .filter(F.col("place") == 1)
        .select(
            "node",
            F.col("source.node").alias("parent"),
            F.col("source.message_id").alias("parent_id"),
        )
    )


def _candidate_sources(passages: DataFrame) -> DataFrame:
    """Each quote's `passages` and their `length`, grouped by `source`: the latest earlier message that wrote them.

    `total` is the length of the quote. `reach` is the most that the source can have written of it: its own passages
    and those of later sources. Levels nested in one that is sure to name a parent are left out.
    """
    traced = (
        _with_source(passages, "hash").repartition("node").groupBy(*QUOTE_KEY, "source")
    )
    votes = traced.agg(
        F.sum("length").alias("length"),
        F.collect_list(F.struct("hash", "length")).alias("passages"),
    )
    quote = Window.partitionBy(*QUOTE_KEY)
    sure_level = F.min(F.when(_meets_quote_threshold("length"), F.col("level"))).over(
        Window.partitionBy("node")
    )
    return (
        votes.withColumn("total", F.sum("length").over(quote))
        .filter(F.col("source").isNotNull())
        .withColumn("reach", F.sum("length").over(quote.orderBy(F.desc("source"))))
        .withColumn(
            "is_earliest",
            F.lead("source").over(quote.orderBy(F.desc("source"))).isNull(),
        )
        .withColumn("last_level", F.coalesce(sure_level, "level"))
        .filter(F.col("level") <= F.col("last_level"))
        .drop("last_level")
    )


def _top_candidates(votes: DataFrame, originals: DataFrame) -> DataFrame:
    """Each quote's `best` source in `votes`, and a `ceiling` that no message exceeds, both as (`length`, `source`).

    A source is also credited with the passages that it wrote and a later message repeated.
    """
    keys = [*QUOTE_KEY, "total", "reach", "source"]
    contenders = votes.filter(_meets_quote_threshold("reach"))
    repeated = votes.filter(~F.col("is_earliest")).select(
        *QUOTE_KEY, F.col("source").alias("latest"), "passages"
    )
    claims = (
        contenders.select(*keys)
        .join(repeated, QUOTE_KEY)
        .filter(F.col("source") < F.col("latest"))
    )
    credits = _filter_source_matches(
        claims.select(*keys, F.inline("passages")), originals
    ).select(*keys, "length")
    lengths = contenders.select(*keys, "length").union(credits).repartition("node")
    scores = lengths.groupBy(*keys).agg(F.sum("length").alias("length"))
    return scores.groupBy(*QUOTE_KEY, "total").agg(
        F.max(F.struct("length", "source")).alias("best"),
        F.max(F.struct(F.col("reach").alias("length"), "source")).alias("ceiling"),
    )


def _rescore_candidates(votes: DataFrame, originals: DataFrame) -> DataFrame:
    """For each quote, the `source` that wrote the greatest `length` of it, among all that could beat its `best`.

    A message can have written no more of a quote than the rarest passage that they share and all commoner ones, and
    that much only if it is no later than any of their latest writers. So a passage's writers are looked up only if
    that ceiling beats `best`. Quotes of the same passages are one `wording`, which is scored once for all of them.
    """
    quoted = checkpoint_eagerly(
        votes.select(
            *MESSAGE_ORDER, "level", "total", "best", "source", F.inline("passages")
        )
    )
    n_quoted = quoted.count()
    writers = checkpoint_eagerly(
        originals.join(
            broadcast_if_small(quoted.select("hash").distinct(), n_quoted), "hash"
        )
    )
    counted = quoted.join(
        broadcast_if_small(writers.groupBy("hash").count(), n_quoted), "hash"
    )
    quote = Window.partitionBy(*QUOTE_KEY)
    commoner = quote.orderBy(F.desc("count"), "hash")
    ceiling = F.struct(
        F.sum("length").over(commoner).alias("length"),
        F.min("source").over(commoner).alias("source"),
    )
    bounded = checkpoint_eagerly(
        counted.withColumns(
            {"ceiling": ceiling, "wording": F.bit_xor("hash").over(quote)}
        )
    )

    could_win = (F.col("ceiling") > F.col("best")) & _meets_quote_threshold(
        "ceiling.length"
    )
    leads = broadcast_if_small(
        bounded.filter(could_win).select("wording", "hash").distinct(), n_quoted
    )
    wordings = broadcast_if_small(
        bounded.select("wording", "hash", "length").distinct(), n_quoted
    )
    claims = (
        writers.join(leads, "hash")
        .select("wording", "source")
        .distinct()
        .join(wordings, "wording")
    )
    scores = (
        _filter_source_matches(claims, writers)
        .groupBy("wording", "source")
        .agg(F.sum("length").alias("length"))
    )

    rivals = checkpoint_eagerly(
        scores.select("wording", "length", "source.*", F.lit(True).alias("is_own"))
    )
    quotes = bounded.select(
        "wording", *MESSAGE_ORDER, "level", "total", F.lit(False).alias("is_own")
    ).distinct()
    return _with_source(
        rivals.unionByName(quotes, allowMissingColumns=True), "wording", "length"
    ).select(
        *QUOTE_KEY,
        "total",
        "source.length",
        F.col("source").dropFields("length").alias("source"),
    )


def _with_source(rows: DataFrame, key: str, *merits: str) -> DataFrame:
    """The quoting rows, each with the `source` among earlier `is_own` rows of its `key` that has the greatest `merits`.

    Ties go to the latest. This is one scan ordered by key and time, so a key that many rows hold makes no pairs.
    """
    original = F.when(F.col("is_own"), F.struct(key, *merits, *MESSAGE_ORDER))
    traced = with_preceding_max(
        rows, [key, *MESSAGE_ORDER, "is_own"], original, "source"
    ).filter(~F.col("is_own"))
    return traced.withColumn(
        "source",
        F.when(F.col("source")[key] == F.col(key), F.col("source").dropFields(key)),
    )


def _filter_source_matches(claims: DataFrame, originals: DataFrame) -> DataFrame:
    """The `claims` whose `source` wrote the passage with their `hash`."""
    written = originals.select("hash", F.col("source.node").alias("writer"))
    return (
        claims.withColumn("writer", F.col("source.node"))
        .join(written, ["writer", "hash"], "semi")
        .drop("writer")
    )


def _meets_quote_threshold(length: str) -> Column:
    return F.col(length) / F.col("total") >= MIN_QUOTED_FRACTION


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Each `node` with its `parent_id`, `depth` and `conversation_id`.

    In each pass a message on its way to the root jumps to where its ancestor has got to, which doubles its reach.
    """
    is_root = F.col("parent").isNull()
    known = moved = links.select(
        "node",
        "parent_id",
        F.col("parent").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        F.when(is_root, F.col("message_id")).alias("conversation_id"),
    )
    is_on_the_way = F.col("ancestor").isNotNull()
    arrived = moved.filter(~is_on_the_way)
    while n_climbing := (climbing := moved.filter(is_on_the_way)).count():
        wanted = climbing.groupBy(F.col("ancestor").alias("node")).agg(
            F.count("*").alias("n_waiting")
        )
        jumps = known.join(broadcast_if_small(wanted, n_climbing), "node").select(
            F.struct("ancestor", "depth", "conversation_id").alias("jump"),
            F.col("node").alias("ancestor"),
            "n_waiting",
        )
        jumped = spread_join(
            climbing, checkpoint_eagerly(jumps), "ancestor", "n_waiting"
        )
        depth = (F.col("depth") + F.col("jump.depth")).alias("depth")
        moved = checkpoint_eagerly(
            jumped.select(
                "node", "parent_id", "jump.ancestor", depth, "jump.conversation_id"
            )
        )
        known = arrived.union(moved)
        arrived = arrived.union(moved.filter(~is_on_the_way))
    return arrived.drop("ancestor")
