"""Turning threads whose messages quote each other into chat dialogues, with built-in functions only.

Messages have `conv_id`, `turn`, `role` and `text`. A line's quote level is the number of `>` that lead it. Each
level's lines and sentences are hashed without case, punctuation and spacing, so a quote may be cut and wrapped anew.
A quoted passage points to the earlier message of its thread that first said it in its own words, with a weight of
its length divided by the times it was said. A level that holds no whole line or sentence of an earlier message is
traced in the same way by windows of a few words, if most of them were said before. A message answers the message that
its shallowest traceable level points to most, the later one if they tie; without such a quote it answers the message
before it.

The first answer to a message continues its dialogue and every other answer starts a new one. So in a dialogue each
message answers the one before it. No step gathers a thread in one task.

A null text is empty, null is a thread and a role like any other, and null turns come first. Equal turns are ordered
by a hash of role and text. Repeated rows are one message, said that many times.
Further columns are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    last,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plumehouse.operators.joins import broadcast_if_small, join_skew_aware
from plumehouse.operators.numbering import add_row_numbers
from plumehouse.sources.scratch import materialize

MESSAGES_PER_CHAT = 64

_BLOCK_MESSAGES = 64
_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_QUOTED_LINE_PATTERN = r"[ \t]*>.*\n*"
# Looking ahead for the quote first spares all other lines the search for these words.
_ATTRIBUTION_PATTERN = (
    r"(?=.++\n++[ \t]*>).*\b(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]*\n+"
)
_IGNORED_CHARS_PATTERN = r"[^\p{L}\p{N}.!?\n]+"
_WINDOW_WORDS = 4
# In scripts that are written without spaces, each letter counts as a word.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message, with its `text` free of quotes and of the lines that introduce them.

    `message` numbers all messages in thread order. `parent` and `parent_turn` name the message that it answers,
    and `quoted` lists the turn that each quote level was traced to. `dialogue` is the number of its dialogue's
    first message, and `position` counts from 0 there.
    """
    text = regexp_replace(coalesce("text", lit("")), r"\r\n?", "\n")
    texts = messages.select("conv_id", "turn", "role", text.alias("text"))
    # A struct compares and joins by its fields, null ones too, so this one key names a message and orders it.
    place = struct("conv_id", "turn", xxhash64("role", "text").alias("digest"))
    # Stored fields come back nullable. Unless these are too, each join casts the key and shuffles its rows anew.
    [(_, as_stored)] = texts.select(place).dtypes
    texts = texts.select(place.cast(as_stored).alias("place"), "role", "text")
    numbered = add_row_numbers(
        texts.select("place").distinct(), [col("place")], "message"
    )
    replies = materialize(_with_parents(numbered, _trace_quotes(texts)))
    own_words = texts.withColumn("text", _strip_quotes(col("text"))).dropDuplicates(
        ["place"]
    )
    linked = own_words.join(
        replies.join(_assign_dialogue_positions(replies), "message"), "place"
    )
    links = ("message", "parent", "parent_turn", "quoted", "dialogue", "position")
    return linked.select("place.conv_id", "place.turn", "role", *links, "text")


def format_chats(
    linked: DataFrame, messages_per_chat: int = MESSAGES_PER_CHAT
) -> DataFrame:
    """Write out the dialogues of `link_replies` with role markers. A long dialogue goes on in further `part`s.

    `turns` lists the messages of a chat in reply order, and `answers_turn` is the turn that its first one answers.
    """
    role = coalesce("role", lit("unknown"))
    shown = concat(lit("<|"), role, lit("|>\n"), "text", lit("<|end|>")).alias("shown")
    part = floor(col("position") / messages_per_chat).alias("part")
    in_order = sort_array(
        collect_list(struct("position", "turn", "parent_turn", shown))
    ).alias("messages")
    chats = linked.groupBy("conv_id", "dialogue", part).agg(
        in_order, F.sum(size("quoted")).alias("quotes_traced")
    )
    return chats.select(
        "conv_id",
        "dialogue",
        "part",
        col("messages.parent_turn")[0].alias("answers_turn"),
        col("messages.turn").alias("turns"),
        "quotes_traced",
        array_join("messages.shown", "\n").alias("text"),
    )


def _levels(texts: DataFrame) -> DataFrame:
    """The `body` of each quote `level` of each message, in which the lines of other levels are blank."""

    def parse(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(level.alias("level"), line.alias("body"))

    lines = texts.select("place", transform(split("text", "\n"), parse).alias("lines"))
    levels = lines.withColumn("level", explode(array_distinct("lines.level")))
    on_level = transform(
        "lines",
        lambda line: when(line["level"] == col("level"), line["body"]).otherwise(""),
    )
    return levels.select("place", "level", array_join(on_level, "\n").alias("body"))


def _hash_passages(texts: DataFrame) -> DataFrame:
    """The lines and sentences of each quote `level` of each message, as `passage`, a hash with the thread."""
    whole_lines = split(replace("plain", lit(".")), "\n")
    sentences = split(
        replace(replace("plain", lit("\n\n"), lit(".")), lit("\n")), r"\."
    )
    pieces = explode(array_remove(array_union(whole_lines, sentences), ""))
    passages = (
        _levels(texts)
        .withColumn("plain", _normalise_text(col("body")))
        .withColumn("piece", pieces)
    )
    return passages.selectExpr(
        "place",
        "level",
        "xxhash64(place.conv_id, piece) AS passage",
        "length(piece) AS length",
    )


def _normalise_text(text: Column) -> Column:
    """Only lower-case letters, digits, line breaks, and a full stop for each end of a sentence.

    Spaces go first, as a plain replacement takes them far faster than the pattern would.
    """
    kept = regexp_replace(replace(lower(text), lit(" ")), _IGNORED_CHARS_PATTERN, "")
    return replace(replace(kept, lit("!"), lit(".")), lit("?"), lit("."))


def _trace_quotes(texts: DataFrame) -> DataFrame:
    """For each message with a traceable quote, its `sources`: the `origin` of each `level`, shallowest first."""
    quotes = materialize(
        _hash_passages(texts.filter(col("text").contains(">")))
        .filter("level > 0")
        .distinct()
    )
    winners = materialize(
        _match_quote_origins(quotes, _hash_passages(texts).filter("level = 0")).drop(
            "matched"
        )
    )
    untraced = materialize(
        quotes.select("place", "level")
        .distinct()
        .join(winners, ["place", "level"], "left_anti")
    )
    if not untraced.isEmpty():
        winners = winners.unionByName(_trace_trimmed_quotes(texts, untraced))
    return winners.groupBy("place").agg(
        sort_array(collect_list(struct("level", "origin"))).alias("sources")
    )


def _trace_trimmed_quotes(texts: DataFrame, untraced: DataFrame) -> DataFrame:
    """Trace quote levels by windows of words. A quoted sentence that is shorter than a window is a window itself."""
    thread = xxhash64("place.conv_id")
    words = regexp_extract_all(lower("body"), lit(_WORD_PATTERN), 0)
    quoting = texts.filter(col("text").contains(">"))
    quoting = quoting.join(
        broadcast_if_small(untraced.select("place")), "place", "left_semi"
    )
    levels = _levels(quoting).join(untraced, ["place", "level"])
    sentences = levels.withColumn(
        "body", explode(split("body", r"[.!?…]|\n[ \t>]*\n"))
    ).withColumn("words", words)
    sentences = sentences.withColumn("length", least(size("words"), lit(_WINDOW_WORDS)))
    quotes = materialize(_hash_windows(sentences).distinct())
    wanted = broadcast_if_small(
        quotes.groupBy(thread.alias("thread")).agg(
            collect_set("length").alias("lengths")
        )
    )
    searched = texts.withColumn("thread", thread)
    said = _levels(join_skew_aware(searched, wanted, ["thread"], "left_semi")).filter(
        "level = 0"
    )
    said = join_skew_aware(
        said.withColumns({"thread": thread, "words": words}), wanted, ["thread"]
    )
    origins = _match_quote_origins(
        quotes, _hash_windows(said.withColumn("length", explode("lengths")))
    )
    totals = quotes.groupBy("place", "level").agg(F.sum("length").alias("total"))
    return (
        origins.join(totals, ["place", "level"])
        .filter("2 * matched > total")
        .select("place", "level", "origin")
    )


def _hash_windows(rows: DataFrame) -> DataFrame:
    """The different runs of `length` of each row's `words`, as `passage`, a hash with the thread."""
    hashes = "transform(sequence(1, size(words) - length + 1), at -> xxhash64(place.conv_id, slice(words, at, length)))"
    fitting = rows.filter("length BETWEEN 1 AND size(words)")
    return fitting.selectExpr(
        "place", "level", f"explode(array_distinct({hashes})) AS passage", "length"
    )


def _match_quote_origins(quotes: DataFrame, said: DataFrame) -> DataFrame:
    """The `origin` that each quote level points to most, and the length of all its passages that were `matched`."""
    originals = said.groupBy("passage").agg(
        F.min("place").alias("origin"), count("*").alias("times_said")
    )
    originals = originals.join(quotes.select("passage").distinct(), "passage")
    is_earlier = "origin < place AND origin.conv_id <=> place.conv_id"
    matches = join_skew_aware(
        quotes, originals, ["passage"], condition=is_earlier
    ).repartition("place")
    weight = (col("length") / col("times_said")).cast("decimal(18, 6)")
    votes = matches.groupBy("place", "level", "origin")
    votes = votes.agg(F.sum(weight).alias("weight"), F.sum("length").alias("matched"))
    winner = F.max(struct("weight", "origin"))["origin"].alias("origin")
    return votes.groupBy("place", "level").agg(
        winner, F.sum("matched").alias("matched")
    )


def _with_parents(numbered: DataFrame, traced: DataFrame) -> DataFrame:
    origins = numbered.selectExpr("place AS origin", "message AS quoted_message")
    quoting = join_skew_aware(
        traced.withColumn("origin", col("sources.origin")[0]), origins, ["origin"]
    )
    previous = numbered.selectExpr("message + 1 AS message", "place AS previous")
    replies = numbered.join(quoting, "place", "left").join(previous, "message", "left")
    follows = "previous IS NOT NULL AND previous.conv_id <=> place.conv_id"
    return replies.selectExpr(
        "place",
        "message",
        f"CASE WHEN origin IS NOT NULL THEN quoted_message WHEN {follows} THEN message - 1 END AS parent",
        f"CASE WHEN origin IS NOT NULL THEN origin.turn WHEN {follows} THEN previous.turn END AS parent_turn",
        "coalesce(transform(sources, one -> struct(one.level AS level, one.origin.turn AS turn)), array()) AS quoted",
    )


def _assign_dialogue_positions(replies: DataFrame) -> DataFrame:
    """Each message's `dialogue` and `position`, by pointer jumping: every pass doubles the reach of the open ones.

    Most messages continue the one before. A window over a bounded block first takes each to the head of its run, so
    a pass jumps over whole runs, and no more messages than those of one run meet on a join key.
    """
    heirs = (
        replies.dropna(subset=["parent"])
        .groupBy("parent")
        .agg(F.min("message").alias("message"))
    )
    block = Window.partitionBy(floor(col("message") / _BLOCK_MESSAGES)).orderBy(
        "message"
    )
    heads_a_run = expr(f"NOT parent <=> message - 1 OR message % {_BLOCK_MESSAGES} = 0")
    head = last(when(heads_a_run, struct("message", "parent")), ignorenulls=True).over(
        block
    )
    runs = (
        replies.select("message")
        .join(heirs, "message", "left")
        .withColumn("head", head)
    )
    places = runs.selectExpr(
        "message",
        "coalesce(head.parent, head.message) AS dialogue",
        "message - head.message + IF(head.parent IS NULL, 0, 1) AS position",
        "head.parent IS NULL AS settled",
    )
    while True:
        places = materialize(places)
        waiting = places.filter("NOT settled").selectExpr(
            "message", "dialogue AS above", "position AS climbed"
        )
        if waiting.isEmpty():
            return places.drop("settled")
        jumped = waiting.join(places.withColumnRenamed("message", "above"), "above")
        jumped = jumped.selectExpr(
            "message", "dialogue", "position + climbed AS position", "settled"
        )
        places = places.filter("settled").unionByName(jumped)


def _strip_quotes(text: Column) -> Column:
    rest = regexp_replace(
        text, f"(?md)^(?:{_QUOTED_LINE_PATTERN}|{_ATTRIBUTION_PATTERN})", ""
    )
    has_quote = text.contains(">") & text.rlike(f"(?md)^{_QUOTED_LINE_PATTERN}")
    return when(has_quote, btrim(rest, lit("\n"))).otherwise(text)
