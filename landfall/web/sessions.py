"""Session analytics over events grouped by visitor ID and session ID, in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import null_if_empty, with_columns_computed_once
from landfall.operators.events import fill_to_null, read_events
from landfall.operators.joins import lookup
from landfall.operators.ordered import (
    add_running_aggregates,
    following,
    max_after,
    last_non_null_before,
)
from landfall.sources.captures import arrival_order
from landfall.storage import materialize

SESSION_KEYS = ("ut_visitor_id", "ut_session_id")

# Page types in the sign-up funnel, in order.
FUNNEL_STEPS = ("product", "quote", "join", "confirm")

EXIT_PAGE = "(exit)"


def session_events(captures_df: DataFrame, *columns: str) -> DataFrame:
    """Return the session keys, arrival order `at` and `columns` of events that have a session.

    Duplicate messages are not removed and appear as identical rows.
    """
    events_df = with_columns_computed_once(
        read_events(captures_df, *SESSION_KEYS, *columns), at=arrival_order()
    )
    has_ids = (
        fill_to_null("ut_visitor_id").isNotNull()
        & fill_to_null("ut_session_id").isNotNull()
    )
    return events_df.filter(has_ids & F.col("at.time").isNotNull()).select(
        *SESSION_KEYS, "at", *columns
    )


def is_sign_up() -> Column:
    return F.col("page_type") == FUNNEL_STEPS[-1]


def summarise_sessions(captures_df: DataFrame) -> DataFrame:
    """Return each session's time range, counts, entry and exit pages, channel and login status."""
    events_df = session_events(
        captures_df, "ut_event", "page_name", "channel", "logged_in_state"
    )
    return (
        events_df.distinct()
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("at.time").alias("started_at"),
            F.max("at.time").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("ut_event") == "view").alias("view_count"),
            F.min_by("page_name", "at").alias("entry_page"),
            F.max_by("page_name", "at").alias("exit_page"),
            F.min_by("channel", "at").alias("channel"),
            F.bool_or(F.col("logged_in_state") == "true").alias("logged_in"),
        )
    )


def compute_join_funnel(captures_df: DataFrame) -> DataFrame:
    """Count the sessions per channel that reach each of `FUNNEL_STEPS` in order.

    For each quote page, look back for a product page and ahead for the next join page and the
    last confirmation. This evaluates all four steps in one ordered pass.
    """
    product_at, quote_at, join_at, confirm_at = (
        F.when(F.col("page_type") == step, F.col("at")) for step in FUNNEL_STEPS
    )
    is_funnel_step = F.col("page_type").isin(*FUNNEL_STEPS)
    # Keep only the first non-funnel event per session, since it may determine the channel.
    events_df = (
        session_events(captures_df, "page_type", "channel")
        .groupBy(*SESSION_KEYS, F.when(is_funnel_step, F.col("at")))
        .agg(F.min(F.struct("at", "page_type", "channel")).alias("event"))
        .select(*SESSION_KEYS, "event.*")
    )
    windowed_df = add_running_aggregates(
        events_df,
        SESSION_KEYS,
        ["at"],
        earlier_product=last_non_null_before(product_at),
        next_join=following(join_at),
        last_confirm=max_after(confirm_at),
    )
    reached_quote = quote_at.isNotNull() & F.col("earlier_product").isNotNull()
    step_conditions = {
        "reached_product": product_at.isNotNull(),
        "reached_quote": reached_quote,
        "reached_join": reached_quote & F.col("next_join").isNotNull(),
        "reached_confirm": reached_quote & (F.col("next_join") < F.col("last_confirm")),
    }
    sessions_df = windowed_df.groupBy(*SESSION_KEYS).agg(
        F.min_by("channel", "at").alias("channel"),
        *(
            F.bool_or(condition).alias(name)
            for name, condition in step_conditions.items()
        ),
    )
    return sessions_df.groupBy("channel").agg(
        F.count("*").alias("session_count"),
        *(F.count_if(name).alias(name) for name in step_conditions),
    )


def count_page_transitions(captures_df: DataFrame) -> DataFrame:
    """Count transitions between consecutive page views, including session exits."""
    views_df = session_events(captures_df, "ut_event", "dom_pathname").filter(
        (F.col("ut_event") == "view") & fill_to_null("dom_pathname").isNotNull()
    )
    pages_df = views_df.select(
        *SESSION_KEYS, "at", F.col("dom_pathname").alias("from_path")
    ).distinct()
    transitions_df = materialize(
        add_running_aggregates(
            pages_df, SESSION_KEYS, ["at"], to_path=following("from_path")
        )
        .fillna(EXIT_PAGE, "to_path")
        .groupBy("from_path", "to_path")
        .agg(F.count("*").alias("transition_count"))
    )
    page_totals_df = transitions_df.groupBy("from_path").agg(
        F.sum("transition_count").alias("all")
    )
    share = F.col("transition_count") / F.col("all")
    return lookup(transitions_df, page_totals_df, ["from_path"]).select(
        *transitions_df.columns, share.alias("share")
    )


def attribute_sign_ups(captures_df: DataFrame) -> DataFrame:
    """Attribute each session's first sign-up to the visitor's last touch across all sessions."""
    campaign = null_if_empty(
        F.regexp_extract("dom_query_string", r"(?:\A|&)cmp=([^&]*)", 1)
    )
    events_df = with_columns_computed_once(
        session_events(captures_df, "page_type", "dom_query_string"),
        campaign=campaign,
        signs_up=is_sign_up(),
    ).drop("page_type", "dom_query_string")
    touchpoint = F.when(
        F.col("campaign").isNotNull(),
        F.struct("campaign", F.col("at.time").alias("touched_at")),
    )
    attribution_events_df = events_df.filter(
        "signs_up OR campaign IS NOT NULL"
    ).distinct()
    return (
        add_running_aggregates(
            attribution_events_df,
            ["ut_visitor_id"],
            ["at"],
            earlier_touch=last_non_null_before(touchpoint),
        )
        .filter("signs_up")
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("at.time").alias("converted_at"),
            F.min_by(F.coalesce(touchpoint, "earlier_touch"), "at").alias("touch"),
        )
        .select(*SESSION_KEYS, "converted_at", "touch.*")
    )
