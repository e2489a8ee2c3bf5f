"""Detection of teacher and room double bookings, and calculation of actual teaching time.

Events recur for up to a year, but are not exploded into one row per day. Instead, the calendar is
split into blocks of ``_WEEKS`` occurrences of the same weekday, each identified by its first day,
``origin``. An event spans at most two blocks, and the ``weeks`` bitmask records when it meets.
Union and intersection of meeting days then become ``|`` and ``&``, on a tenth of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty, all_not_null
from rosterlens.functions.dates import parse_date, parse_minute_of_day
from rosterlens.functions.numbers import parse_id_list
from rosterlens.operators.joins import skew_join
from rosterlens.schema import EVENT_TEACHERS, EVENT_TYPE, ROLES
from rosterlens.storage.scratch import checkpoint

ROOM = ("budova", "mistnost")
MAX_SPAN_DAYS = 366
BOOKINGS_PER_TASK = 2_000

# Must be even, so that week parity maps to the same bits in every block, and below the sign bit.
_WEEKS = 60
_EVEN_WEEKS_MASK = int("01" * (_WEEKS // 2), 2)


def meeting_weeks(timetable: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return ``group_columns`` with ``origin``, ``weeks`` and the ``starts`` and ``ends`` minutes.

    An event meets on its first date and then weekly, or fortnightly in odd or even weeks, through
    its last date. Events with invalid or reversed dates or times, or that span more than
    ``MAX_SPAN_DAYS``, are dropped. Rows that differ only in ``weeks`` are merged.
    """
    is_valid = f"starts < ends AND last_day - first_day BETWEEN 0 AND {MAX_SPAN_DAYS}"
    blocks = f"sequence(floor(first_week / {_WEEKS}), floor(last_week / {_WEEKS}))"
    start_bit = f"int(greatest(first_week - run * {_WEEKS}, 0))"
    end_bit = f"int(least(last_week - run * {_WEEKS} + 1, {_WEEKS}))"
    recurrence_mask = f"IF(tyden_zkr IN ('L', 'S'), shiftleft({_EVEN_WEEKS_MASK}L, int(first_week & 1)), -1L)"
    return (
        timetable.withColumns(
            {
                "first_day": F.unix_date(parse_date("datum_od")),
                "last_day": F.unix_date(parse_date("datum_do")),
                "starts": parse_minute_of_day("hodina_skut_od"),
                "ends": parse_minute_of_day("hodina_skut_do"),
            }
        )
        .selectExpr(
            *group_columns,
            "starts",
            "ends",
            "tyden_zkr",
            f"{is_valid} AS valid",
            "pmod(first_day, 7) AS weekday",
            "floor(first_day / 7) AS first_week",
            "floor(first_day / 7) + (last_day - first_day) DIV 7 AS last_week",
        )
        .selectExpr("*", f"explode(IF(valid, {blocks}, NULL)) AS run")
        .groupBy(
            *group_columns,
            F.expr(f"int(run * {_WEEKS} * 7 + weekday) AS origin"),
            "starts",
            "ends",
        )
        .agg(
            F.expr(
                f"bit_or((shiftleft(1L, {end_bit}) - shiftleft(1L, {start_bit})) & {recurrence_mask}) AS weeks"
            )
        )
        .filter("weeks <> 0")
    )


def _explode_teachers(timetable: DataFrame) -> DataFrame:
    return timetable.withColumn(
        "idno", F.explode(parse_id_list(EVENT_TEACHERS))
    ).filter(all_not_null("idno"))


def _split_into_segments(
    bookings: DataFrame, resource_key: Sequence[str], clashing_only: bool
) -> DataFrame:
    """Split bookings at every start and end time within the same resource and block.

    Two bookings then overlap if and only if they share a segment, from ``since`` to ``until``. The
    number of boundaries collected is limited by the 1,440 minutes in a day. ``crowd`` is the
    block's booking count. ``clashing_only`` skips blocks in which no two bookings share a week or
    no two share a half-hour slot.
    """
    bookings = checkpoint(bookings)
    block_key = [*resource_key, "origin"]
    half_hour_mask = (
        "shiftleft(1L, int((ends + 29) DIV 30)) - shiftleft(1L, int(starts DIV 30))"
    )
    overlap_checks = (
        f"sum(bit_count({mask})) > bit_count(bit_or({mask}))"
        for mask in ("weeks", half_hour_mask)
    )
    boundaries = bookings.groupBy(*block_key).agg(
        F.expr(
            "sort_array(array_union(collect_set(starts), collect_set(ends))) AS cuts"
        ),
        F.expr(f"{' AND '.join(overlap_checks)} AS may_clash"),
        F.expr("count(*) AS crowd"),
    )
    segment_indices = "sequence(int(array_position(cuts, starts)), int(array_position(cuts, ends)) - 1)"
    return (
        skew_join(
            bookings,
            boundaries.filter("may_clash") if clashing_only else boundaries,
            block_key,
        )
        .selectExpr("*", f"explode({segment_indices}) AS cut")
        .selectExpr(
            *bookings.columns, "crowd", "cuts[cut - 1] AS since", "cuts[cut] AS until"
        )
    )


def teaching_load(timetable: DataFrame) -> DataFrame:
    """Count the days and minutes with any lecture, tutorial or seminar, per year and teacher."""
    teaching_events = timetable.filter(
        F.col(EVENT_TYPE).isin(*(role.event_type for role in ROLES))
        & all_not_null("rok")
    )
    teacher_key = ["rok", "idno"]
    return (
        _split_into_segments(
            meeting_weeks(_explode_teachers(teaching_events), teacher_key),
            teacher_key,
            clashing_only=False,
        )
        .groupBy(*teacher_key, "origin", "since", "until")
        .agg(F.bit_or("weeks").alias("weeks"))
        .groupBy(*teacher_key, "origin")
        .agg(
            F.expr("bit_count(bit_or(weeks)) AS days"),
            F.expr("sum(bit_count(weeks) * (until - since)) AS minutes"),
        )
        .groupBy(*teacher_key)
        .agg(
            F.sum("days").alias("teaching_days"),
            F.sum("minutes").alias("teaching_minutes"),
        )
    )


def teacher_clashes(timetable: DataFrame) -> DataFrame:
    """Return each teacher's double-booked days, with the booking count and ``peak`` concurrency.

    Events at the same time in the same room are taught together, so they count as one booking.
    """
    bookings = meeting_weeks(_explode_teachers(timetable), ["idno", *ROOM])
    return (
        _split_into_segments(bookings, ["idno"], clashing_only=True)
        .selectExpr("*", f"explode(sequence(0, {_WEEKS - 1})) AS week")
        .filter("bit_get(weeks, week) = 1")
        .groupBy(
            "idno",
            F.expr("date_from_unix_date(origin + 7 * week) AS meeting_day"),
            "since",
        )
        .agg(
            F.expr("count(*) AS running"),
            F.expr("count_if(starts = since) AS starting"),
        )
        .groupBy("idno", "meeting_day")
        .agg(F.sum("starting").alias("bookings"), F.max("running").alias("peak"))
        .filter("peak > 1")
    )


def room_clashes(
    timetable: DataFrame, bookings_per_task: int = BOOKINGS_PER_TASK
) -> DataFrame:
    """Return pairs of events that overlap in the same room, excluding those taught together.

    If two events overlap, one starts while the other is active, so only those pairs are generated.
    Each event is joined first to the room's other ``party`` values (a group or a standalone event)
    and then to their events, which avoids a self-join within large groups. Rooms with many
    bookings are salted.
    """
    party_expr = (
        "IF(grup_idno <> '', 'group ' || grup_idno, 'event ' || roak_idno) AS party"
    )
    events = timetable.filter(all_non_empty("roak_idno", *ROOM)).selectExpr(
        "*", party_expr
    )
    bookings = meeting_weeks(events, [*ROOM, "party", "roak_idno"])
    segments = checkpoint(_split_into_segments(bookings, ROOM, clashing_only=True))

    segment_key = [*ROOM, "origin", "since"]
    num_salts = f"ceil(crowd / {bookings_per_task})"
    first_segments = segments.filter("starts = since").selectExpr(
        *segment_key,
        f"pmod(hash(roak_idno), {num_salts}) AS salt",
        "party AS own_party",
        "roak_idno AS own_id",
        "weeks AS own_weeks",
    )
    active_parties = (
        segments.groupBy(*segment_key, "party", "crowd")
        .agg(F.bit_or("weeks").alias("party_weeks"))
        .selectExpr(
            *segment_key,
            "party",
            "party_weeks",
            f"explode(sequence(0, {num_salts} - 1)) AS salt",
        )
    )
    pair_key = [*ROOM, "event_a", "event_b"]
    first_week = "bit_count((weeks & -weeks) - 1)"
    return (
        skew_join(first_segments, active_parties, [*segment_key, "salt"])
        .filter("own_party <> party AND (own_weeks & party_weeks) <> 0")
        .transform(skew_join, segments, [*segment_key, "party"])
        .filter("own_id <> roak_idno AND (own_weeks & weeks) <> 0")
        .selectExpr(
            *ROOM,
            "least(own_id, roak_idno) AS event_a",
            "greatest(own_id, roak_idno) AS event_b",
            "origin",
            "own_weeks & weeks AS weeks",
        )
        .groupBy(*pair_key, "origin")
        .agg(F.bit_or("weeks").alias("weeks"))
        .groupBy(*pair_key)
        .agg(
            F.expr("sum(bit_count(weeks)) AS clash_days"),
            F.expr(f"date_from_unix_date(min(origin + 7 * {first_week})) AS first_day"),
        )
    )
