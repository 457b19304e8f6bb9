"""From topic messages to history rows.

Messages are decoded against the fixed play record, their epoch timestamp is
replaced by local time text and calendar parts, values are checked against the
history table's column widths, and accepted rows get ids above the table's
largest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tunelog.functions.codec import (
    decode_problem,
    decoded_fields,
    encode_record,
    parsed_message,
    quoted_numbers,
    record_fields,
)
from tunelog.functions.json_values import is_object_text, only_value, parse_closed_list
from tunelog.functions.plan_shapes import evaluate_once
from tunelog.functions.timeparts import (
    calendar_parts,
    epoch_ms_to_local,
    local_to_epoch_ms,
    text_to_local,
    time_text,
)
from tunelog.schema import (
    CALENDAR_COLUMNS,
    DEFAULT_ZONE,
    ENRICHED_COLUMNS,
    PLAY_COLUMNS,
    WIDTH_LIMITS,
)

POSITION = ("partition", "offset")


def encode_messages(plays: DataFrame, carry: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """Plays with ``value``: the play record as one UTF-8 JSON object, nulls written out."""
    return plays.select(*carry, *PLAY_COLUMNS, encode_record(PLAY_COLUMNS).alias("value"))


def messages_from_history(history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stored rows as messages again: ``id``, the eleven play-record fields and ``value``.

    The time text is read on the clock of ``zone``; it gives NULL unless it names a real time.
    """
    epoch = local_to_epoch_ms(text_to_local(F.col("timestamp")), zone)
    plays = history.select("id", *[epoch.alias(c) if c == "timestamp" else F.col(c) for c in PLAY_COLUMNS])
    return encode_messages(plays, carry=("id",))


def decode_messages(messages: DataFrame, carry: tuple[str, ...] = POSITION) -> DataFrame:
    """One row per message: ``carry`` columns, then the eleven play-record fields.

    A value that is null, empty, malformed, truncated, or JSON other than an
    object gives eleven NULLs and the row stays.
    """
    # Each step has a projection of its own, so that no text is rewritten, parsed or searched twice.
    texts = messages.select(*carry, quoted_numbers(F.col("value").cast("string")).alias("_text"))
    closed = texts.select("*", parse_closed_list(F.col("_text")).alias("_closed"))
    record = F.when(is_object_text(F.col("_text")), only_value(F.col("_closed"), F.col("_text")))
    parsed = closed.select(*carry, record.alias("_record"))
    found = parsed.select(*carry, *record_fields(F.col("_record")))
    return evaluate_once(found.select(*carry, *decoded_fields()))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Quarantine report: ``partition``, ``offset`` and the first reason a value fails.

    Reasons are ``empty``, ``malformed``, ``not_object`` and ``mistyped``.
    """
    # The value is parsed in a projection of its own: a parse referenced only
    # from later CASE branches would not be shared and would run per branch.
    parsed = evaluate_once(messages.select(*POSITION, "value", parsed_message(F.col("value")).alias("_json")))
    checked = evaluate_once(parsed.select(*POSITION, decode_problem(F.col("value"), F.col("_json")).alias("reason")))
    return checked.where(F.col("reason").isNotNull())


def play_values(messages: DataFrame) -> DataFrame:
    """Position, song and create time of every message with a play time, and a digest of its play record."""
    decoded = decode_messages(messages.withColumn("created", F.col("timestamp")), carry=(*POSITION, "created"))
    return decoded.where(F.col("timestamp").isNotNull()).select(
        *POSITION, "song_id", "created", F.sha2(encode_record(PLAY_COLUMNS), 256).alias("play")
    )


def replayed_messages(values: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Messages created less than ``window_seconds`` after the last one with the same play record.

    Takes the rows of :func:`play_values`. A record's messages are compared within
    slots as long as the window, and the first of a slot with the last of the slot
    before, so that a record sent very many times is spread over tasks.
    """
    window = window_seconds * 1_000_000
    at = F.struct("created", *POSITION)
    slotted = values.withColumn("_slot", F.floor(F.unix_micros("created") / window))
    order = Window.partitionBy("play", "_slot").orderBy("created", *POSITION)
    last = slotted.groupBy("play", (F.col("_slot") + 1).alias("_slot")).agg(F.max(at).alias("_last"))
    earlier = F.coalesce("_before", "_last")
    paired = slotted.withColumn("_before", F.lag(at).over(order)).join(last, ["play", "_slot"], "left")
    paired = paired.withColumn("_earlier", earlier)
    return paired.where(F.unix_micros("created") - F.unix_micros("_earlier.created") < window).select(
        *POSITION,
        "song_id",
        "created",
        F.col("_earlier.partition").alias("earlier_partition"),
        F.col("_earlier.offset").alias("earlier_offset"),
        F.col("_earlier.created").alias("earlier_created"),
    )


def enrich(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Replace the epoch-millisecond ``timestamp`` by local time text and calendar parts.

    The text is ``yyyy-MM-dd HH:mm:ss`` in ``zone``; weekday runs from
    1 = Sunday to 7 = Saturday. A NULL or out-of-range timestamp gives NULL
    text and six NULL parts. Other columns pass through in place.
    """
    local = epoch_ms_to_local(F.col("timestamp"), zone)
    parts = calendar_parts(local)
    out: list[Column] = []
    for c in decoded.columns:
        out.append(time_text(local).alias("timestamp") if c == "timestamp" else F.col(c))
    out += [parts[c].alias(c) for c in CALENDAR_COLUMNS]
    return decoded.select(*out)


def enriched_messages(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Decoded messages with time text and calendar parts: position, then 17 columns."""
    return enrich(decode_messages(messages), zone)


def _fits(c: Column, limit: int) -> Column:
    """NULL, at most ``limit`` characters, or so once trailing spaces are removed."""
    return c.isNull() | (F.char_length(F.rtrim(c)) <= F.lit(limit))


def check_widths(rows: DataFrame, limits: dict[str, int] = WIDTH_LIMITS) -> DataFrame:
    """Add ``ok`` and ``failing`` (sorted names of columns too wide) and cut values.

    A value fits when it is NULL or at most its limit long after trailing
    U+0020 spaces are dropped; a fitting value is stored cut to the limit.
    Only the offending row is refused, never its batch.
    """
    present = {c: limits[c] for c in rows.columns if c in limits}
    failing = F.array_sort(
        F.filter(
            F.array(*[F.when(~_fits(F.col(c), n), F.lit(c)) for c, n in present.items()]),
            lambda x: x.isNotNull(),
        )
    )
    cut = [
        F.when(F.char_length(F.col(c)) > F.lit(present[c]), F.substring(F.col(c), 1, present[c]))
        .otherwise(F.col(c))
        .alias(c)
        if c in present
        else F.col(c)
        for c in rows.columns
    ]
    return rows.select(*cut, failing.alias("failing")).withColumn("ok", F.size("failing") == 0)


def max_id(history: DataFrame) -> int:
    """Largest ``id`` of a history table, 0 when it has none."""
    return int(history.agg(F.max("id")).first()[0] or 0)


def assign_ids(rows: DataFrame, above: int, position: tuple[str, str] = POSITION) -> DataFrame:
    """Add ``id``: unique, above ``above``, strictly increasing with ``position``.

    Ids are laid out per topic partition, each partition a run of ids as long
    as its offset range, in partition order; gaps are allowed. Only the
    per-partition offset ranges are aggregated and sent to every task (one row
    per topic partition), so no message row is shuffled, and
    the same input and starting id give the same ids.
    """
    part, off = position
    ranges = rows.groupBy(part).agg(F.min(off).alias("_lo"), F.max(off).alias("_hi"))
    # One row per topic partition: ranked and measured on a table whose size
    # is the partition count of the topic.
    ranked = ranges.select(
        part,
        "_lo",
        (F.row_number().over(_by_partition(part)) - 1).alias("_rank"),
        (F.col("_hi") - F.col("_lo") + 1).alias("_len"),
    )
    stats = ranked.agg(F.max("_len"), F.count(F.lit(1))).first()
    span, parts = int(stats[0] or 0), int(stats[1] or 0)
    if span and above + parts * span >= 2**63 - 1:
        raise OverflowError("offset ranges too wide to lay ids out per partition")
    return rows.join(F.broadcast(ranked.select(part, "_lo", "_rank")), part).select(
        *rows.columns,
        (F.lit(above + 1) + F.col("_rank") * F.lit(span) + (F.col(off) - F.col("_lo"))).alias("id"),
    )


# Copies of one row that a single task writes when rows are restored.
COPIES_PER_TASK = 100_000


def rows_lacking(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """What ``stored`` lacks of ``rows``, by content and number of copies.

    Both are compared by the 17 history columns, with nulls equal. Only counts
    are shuffled, and the copies of a very frequent row are spread over tasks.
    """
    counted = rows.select(*ENRICHED_COLUMNS, F.lit(1).alias("_n")).unionByName(
        stored.select(*ENRICHED_COLUMNS, F.lit(-1).alias("_n"))
    )
    lacking = counted.groupBy(*ENRICHED_COLUMNS).agg(F.sum("_n").alias("_n")).where(F.col("_n") > 0)
    parts = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / COPIES_PER_TASK))
    spread = lacking.withColumn("_part", F.explode(parts)).repartition("_part", *ENRICHED_COLUMNS)
    copies = F.least(F.col("_n") - F.col("_part") * COPIES_PER_TASK, F.lit(COPIES_PER_TASK))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies))).select(*ENRICHED_COLUMNS)


def _by_partition(part: str) -> WindowSpec:
    return Window.orderBy(part)


def history_rows(rows: DataFrame) -> DataFrame:
    """``id`` and the 17 history columns, in table order."""
    return rows.select("id", *ENRICHED_COLUMNS)
