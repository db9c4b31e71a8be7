r"""Chat formatting with round-trip validation, using only built-in DataFrame functions.

    conversation = { turn }
    turn         = opening role separator text closing line-feed

Each turn is rendered unescaped and parsed back. If the round trip fails, the lowest sufficient escape level is used:
first a backslash is inserted into each control string, so ``</turn>`` becomes ``<\/turn>``; if that still fails,
the turn's original backslashes are doubled as well. Text with no conflicts reaches the model unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import clean_text
from tillhouse.operators.frames import (
    alias_columns,
    with_columns_evaluated_once,
    with_struct_evaluated_once,
)

PLAIN, CONTROL_STRINGS, BACKSLASHES = ESCAPE_LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn, and the roles whose text contributes to the training loss."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(marker) < 2 or "\\" in marker
            for marker in (self.opening, self.separator, self.closing)
        ):
            raise ValueError(
                "A control string needs at least two characters, and may have no backslash."
            )

    def render(self, turn: Column) -> Column:
        """Render a turn whose ``role`` and ``text`` are already escaped."""
        opening, separator, closing = map(
            F.lit, (self.opening, self.separator, self.closing + "\n")
        )
        return F.concat(opening, turn["role"], separator, turn["text"], closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs.

        Every opening marker starts a turn, which ends at its first closing marker. The first separator splits the
        role from the text.
        """

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.separator, 1)
            text = F.substr(body, F.length(role) + (len(self.separator) + 1))
            return F.struct(
                *alias_columns(role=self.unescape(role), text=self.unescape(text))
            )

        chunks = F.filter(
            F.split(formatted, _escape_regex(self.opening)), lambda _, index: index > 0
        )
        return F.transform(
            F.transform(
                chunks, lambda chunk: F.substring_index(chunk, self.closing, 1)
            ),
            parse_turn,
        )

    def escape(self, turn: Column, level: int) -> Column:
        """Escape a turn's ``role`` and ``text`` at the given ``level``."""

        def escape_content(content: Column, *markers: str) -> Column:
            if level >= BACKSLASHES:
                content = F.replace(content, F.lit("\\"), F.lit("\\\\"))
            if level >= CONTROL_STRINGS:
                pattern = "|".join(
                    f"{_escape_regex(marker[0])}(?={_escape_regex(marker[1:])})"
                    for marker in markers
                )
                content = F.regexp_replace(content, pattern, r"$0\\")
            return content

        role = escape_content(turn["role"], self.opening, self.separator, self.closing)
        return F.struct(
            *alias_columns(
                role=role,
                text=escape_content(turn["text"], self.opening, self.closing),
                level=F.lit(level),
            )
        )

    def unescape(self, content: Column) -> Column:
        escapable = "|".join(
            _escape_regex(marker[1])
            for marker in (self.opening, self.separator, self.closing)
        )
        return F.regexp_replace(content, rf"\\(\\|{escapable})", "$1")

    def escape_until_identical(self, turn: Column) -> Column:
        """Escape a turn at the lowest level that round-trips through the parser."""
        *candidates, fallback = (self.escape(turn, level) for level in ESCAPE_LEVELS)
        return F.coalesce(
            *(
                F.when(self.parse(self.render(escaped)) == F.array(turn), escaped)
                for escaped in candidates
            ),
            fallback,
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Unescape and concatenate the text selected by the loss mask."""
        texts = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span.start + 1, span.end - span.start),
        )
        return F.array_join(F.transform(texts, lambda text: self.unescape(text)), "")


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``part``.

    Each part covers ``turns_per_part`` turn numbers, so a very long conversation is spread across rows and tasks.
    Concatenating its parts in order gives the full text. Each part has ``n_turns``, the ``formatted`` text, the
    ``loss_spans`` of the trained roles' text as zero-based code point offsets, and ``n_escaped``, the number of
    escaped turns. ``round_trip`` is true if parsing the part recovers its turns, which holds unless the template's
    control strings overlap. ``is_whole`` marks parts that contain an entire conversation and need no reassembly.

    A null role or text is treated as empty, and text is never truncated. Rows with a null turn number sort first,
    ties are ordered by role and text, and duplicate rows are all rendered. Rows with a null ``conv_id`` form a single
    conversation. Parts with a null turn number or ``conv_id`` are never marked ``is_whole``. Other columns are not read.
    """
    source = F.struct(*alias_columns(role=clean_text("role"), text=clean_text("text")))
    part = F.floor(F.col("turn") / turns_per_part)
    source_turns = conversations.select(
        "conv_id", "turn", *alias_columns(part=part, source=source)
    )
    turns = with_struct_evaluated_once(
        source_turns.repartition("conv_id", "part"),
        template.escape_until_identical(F.col("source")),
    )
    turns = turns.withColumn("rendered", template.render(F.struct("role", "text")))

    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "source")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end",
        F.sum(F.length("rendered")).over(running_window) - len(template.closing + "\n"),
    )
    turns = turns.withColumn("start", F.col("end") - F.length("text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("start", "end", "rendered", "source"))
    )
    parts = turns.groupBy("conv_id", "part").agg(
        *alias_columns(
            n_turns=F.count("*"),
            n_escaped=F.count_if(F.col("level") > PLAIN),
            turns=sorted_turns,
        )
    )
    # The parts are already partitioned by the join key, and a hash join avoids sorting their text again.
    parts = parts.join(
        _find_single_part_conversations(source_turns).hint("shuffle_hash"),
        ["conv_id", "part"],
        "left",
    ).fillna(False, "is_whole")

    parts = parts.withColumn("formatted", F.array_join("turns.rendered", ""))
    trained_turns = F.filter(
        "turns", lambda turn: turn["source"]["role"].isin(*template.trained_roles)
    )
    loss_spans = F.transform(
        trained_turns,
        lambda turn: F.struct(*alias_columns(start=turn["start"], end=turn["end"])),
    )
    round_trip = template.parse(F.col("formatted")) == F.col("turns.source")
    derived_columns = alias_columns(loss_spans=loss_spans, round_trip=round_trip)
    return parts.select(
        "conv_id",
        "part",
        "is_whole",
        "n_turns",
        "n_escaped",
        "formatted",
        *derived_columns,
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit counts and checksums per ``conv_id``, using only the formatted text and loss mask.

    ``turns_sha256`` hashes the role and text, each followed by a line feed, of all ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the mask. Single-part conversations are
    hashed before the shuffle. Partial SHA-256 digests can't be merged, so multi-part conversations are first
    collected into one row.
    """
    formatted = F.col("formatted")
    line_feed = F.lit("\n")
    is_whole = F.col("is_whole")
    lines = F.transform(
        template.parse(formatted),
        lambda turn: F.concat(turn.role, line_feed, turn.text, line_feed),
    )
    parts = parts.select("conv_id", "part", "is_whole", "formatted", "loss_spans")
    parsed = with_columns_evaluated_once(
        parts, lines=lines, masked=template.masked_text(formatted, F.col("loss_spans"))
    )
    aggregated = parsed.groupBy("conv_id").agg(
        *alias_columns(
            digested=F.first(
                F.when(is_whole, _conversation_digests(F.col("lines"), F.col("masked")))
            ),
            split=F.sort_array(
                F.collect_list(F.when(~is_whole, F.struct("part", "lines", "masked")))
            ),
            formatted_chars=F.sum(F.length(formatted)),
        )
    )
    digests = F.coalesce(
        "digested",
        _conversation_digests(
            F.flatten("split.lines"), F.array_join("split.masked", "")
        ),
    )
    audit = aggregated.withColumn("digests", digests).select(
        "conv_id", "digests.*", "formatted_chars"
    )
    return audit.withColumns(
        {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def _conversation_digests(lines: Column, masked_text: Column) -> Column:
    """Build the audit struct for one conversation. Checksums are binary, which halves their shuffle size."""
    return F.struct(
        *alias_columns(
            n_turns=F.size(lines).cast("long"),
            turns_sha256=F.unhex(F.sha2(F.array_join(lines, ""), 256)),
            loss_chars=F.length(masked_text).cast("long"),
            loss_sha256=F.unhex(F.sha2(masked_text, 256)),
        )
    )


def _find_single_part_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` and ``part`` of conversations contained in one non-null part, without reading text."""
    is_single_part = (F.min("part") == F.max("part")) & F.every(F.isnotnull("part"))
    return (
        turns.groupBy("conv_id")
        .agg(*alias_columns(part=F.min("part"), is_whole=is_single_part))
        .filter("is_whole")
    )


def _escape_regex(literal: str) -> str:
    """Quote a literal string for use in a Java regular expression."""
    return rf"\Q{literal}\E"
