"""Reversible chat formatting with round-trip validation, using only DataFrame operations.

The grammar is::

    conversation = turn*
    turn         = "### " role ": " content "</turn>" newline

Neither role nor content may contain ``"### "`` or ``"</turn>"``, and a role may not contain ``": "``.
These delimiters are escaped with a backslash before their last character, so they never appear intact.
Unescaping drops a backslash that precedes a backslash, a space or ``>``; any other is literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.llm.rows import text_or_empty
from perilgrid.operators.combine import union_all

OPEN, COLON, CLOSE = "### ", ": ", "</turn>"
TURN_END = CLOSE + "\n"

TURNS_PER_PART = 256

# Escaping levels. Each turn uses the lowest level at which it round-trips unchanged.
VERBATIM, MARKERS, MARKERS_AND_BACKSLASHES = range(3)


def _escape(text: Column, markers: Sequence[str], level: int) -> Column:
    if level >= MARKERS_AND_BACKSLASHES:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for marker in markers if level >= MARKERS else ():
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[:-1]}\\{marker[-1]}"))
    return text


def unescape(text: Column) -> Column:
    """Restore an escaped role or content string to its original value."""
    return F.when(
        text.contains("\\"), F.regexp_replace(text, r"\\([\\ >])", "$1")
    ).otherwise(text)


def parse(formatted: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs, or null if malformed."""

    def is_well_formed(segment: Column) -> Column:
        closes_once = F.instr(segment, CLOSE) == F.length(segment) - len(CLOSE)
        return segment.endswith(TURN_END) & closes_once & segment.contains(COLON)

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, COLON, 1)
        header_len = F.length(role) + len(COLON)
        content = segment.substr(
            header_len + 1, F.length(segment) - header_len - len(TURN_END)
        )
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    segments = F.filter(F.split(formatted, OPEN), lambda _, index: index > 0)
    has_valid_start = formatted.startswith(OPEN) | (formatted == "")
    return F.when(
        has_valid_start & F.forall(segments, is_well_formed),
        F.transform(segments, parse_turn),
    )


def _render_turn(source: Column) -> Column:
    """Render a turn's ``header`` and ``content`` at the lowest escaping level that round-trips."""
    candidates = []
    for level in (VERBATIM, MARKERS, MARKERS_AND_BACKSLASHES):
        role = _escape(source["role"], (OPEN, CLOSE, COLON), level)
        header = F.concat(F.lit(OPEN), role, F.lit(COLON))
        content = _escape(source["text"], (OPEN, CLOSE), level)
        round_trips = parse(F.concat(header, content, F.lit(TURN_END))) == F.array(
            source
        )
        candidate = F.struct(
            header.alias("header"),
            content.alias("content"),
            F.lit(level).alias("level"),
        )
        candidates.append(F.when(round_trips, candidate))
    return F.coalesce(*candidates, F.raise_error("A turn doesn't survive formatting."))


def format_chats(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render turns as ``conv_id``, ``part``, ``whole``, ``text``, ``loss_spans`` and ``n_escaped``.

    A conversation's text is its parts concatenated in order. Each part covers ``turns_per_part``
    turn numbers, which spreads very long conversations across tasks; most fit in part 0 and are
    flagged ``whole``. Loss spans locate the content of ``loss_roles`` turns by 0-based ``start`` and
    ``length``, in code points of the part's text. Each text is re-parsed and checked against its turns.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicates are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    source = F.struct(
        text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    numbered = turns.select(
        "conv_id",
        F.call_function("div", turn_number, F.lit(turns_per_part)).alias("part"),
        turn_number.alias("turn"),
        source.alias("source"),
    )
    # A sentinel row with no turn in part 0 marks the conversation as having other parts.
    sentinels = (
        numbered.filter("part != 0")
        .select("conv_id", F.lit(0).alias("part"))
        .distinct()
    )
    is_turn = F.col("source").isNotNull()

    # Repartition before rendering, so text is shuffled once and without its rendered copy.
    partitioned = union_all([numbered, sentinels]).repartition("conv_id", "part")
    rendered_turns = partitioned.select(
        "*", F.inline(F.array(F.when(is_turn, _render_turn(F.col("source")))))
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "source")
    rendered = F.concat("header", "content", F.lit(TURN_END))
    end_offset = F.sum(F.length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("content").cast("long")
    span = F.struct(
        (F.col("end") - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    loss_span = F.when(F.col("source.role").isin(*loss_roles), span)
    entry = F.struct(
        "end", "source", rendered.alias("rendered"), loss_span.alias("span")
    )
    parts = (
        rendered_turns.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.when(is_turn, entry))).alias("entries"),
            F.every(is_turn & (F.col("part") == 0)).alias("whole"),
            F.count_if(F.col("level") > VERBATIM).alias("n_escaped"),
        )
        .filter(F.size("entries") > 0)
        .withColumn("text", F.array_join("entries.rendered", ""))
    )
    round_trips = parse(F.col("text")) == F.col("entries.source")
    round_trip_error = F.raise_error("A conversation doesn't survive formatting.")
    return parts.select(
        "conv_id",
        "part",
        "whole",
        F.when(round_trips, F.col("text")).otherwise(round_trip_error).alias("text"),
        F.array_compact("entries.span").alias("loss_spans"),
        "n_escaped",
    )


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and hashes from only the formatted text and loss spans.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. Parts are parsed, and ``whole``
    conversations hashed, before the shuffle. Partial SHA-256 digests can't be merged, so the parsed
    parts of a multi-part conversation are concatenated in one task and must fit in one row.
    """
    text = F.col("text")

    def extract_loss_text(span: Column) -> Column:
        return unescape(
            text.substr((span["start"] + 1).cast("int"), span["length"].cast("int"))
        )

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = formatted.withColumn("turns", parse(text)).select(
        "conv_id",
        "part",
        "whole",
        F.size("turns").alias("n_turns"),
        F.length(text).alias("formatted_chars"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("lines"),
        F.array_join(F.transform("loss_spans", extract_loss_text), "").alias("loss"),
    )

    def aggregate_sha256(column: str) -> Column:
        hash_or_text = (
            F.when(F.col("whole"), F.sha2(column, 256))
            .otherwise(F.col(column))
            .alias("sent")
        )
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct("part", hash_or_text)))["sent"], ""
        )
        return F.when(F.every("whole"), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_sha256("lines").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_sha256("loss").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
