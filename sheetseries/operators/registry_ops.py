"""Registry operators: allow lists, subscriptions, sender resolution, request checks, edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, mask_address, stripped_or_null, strip_ws
from ..sources.registry import parse_entries, scan_registry
from .joins import join_null_safe

# Defaults of a planned subscription: the subject token every report carries and the lookback.
DEFAULT_HINT = "healthcheck"
DEFAULT_HOURS = 240


def allowed_senders(flat: DataFrame, explicit: list[str] | None = None) -> DataFrame:
    """The global allow list: every configured sender, trimmed and lower-cased, sorted.

    A non-empty ``explicit`` list replaces the registry's senders.
    """
    if explicit:
        cleaned = sorted({e.strip().lower() for e in explicit if e and e.strip()})
        return flat.sparkSession.createDataFrame([(e,) for e in cleaned], "sender string")
    s = F.lower(strip_ws("sender"))
    return flat.select(s.alias("sender")).where(F.col("sender") != "").distinct().orderBy("sender")


def allowed_senders_per_client(flat: DataFrame) -> DataFrame:
    """Each client's own allow list from its client and region senders."""
    s = F.lower(strip_ws("sender"))
    return (
        flat.select("client", s.alias("sender"))
        .where(F.col("sender") != "")
        .distinct()
        .orderBy("client", "sender")
    )


def registry_catalog(flat: DataFrame) -> DataFrame:
    """Every client with its sorted regions, with and without legacy lists."""
    region = F.col("region")
    return (
        flat.groupBy("client")
        .agg(
            F.array_sort(F.collect_set(region)).alias("regions"),
            F.array_sort(F.collect_set(F.when(~F.coalesce(F.col("legacy"), F.lit(False)), region))).alias(
                "configured_regions"
            ),
        )
        .withColumn("n_regions", F.size("regions"))
        .orderBy("client")
    )


def mask_registry(flat: DataFrame, include_senders: bool = False) -> DataFrame:
    """Public registry view: senders masked before the ``@``; with ``include_senders`` also as they are."""
    raw = ["sender"] if include_senders else []
    return flat.select("client", "region", mask_address("sender").alias("sender_masked"), "legacy", *raw)


def plan_subscriptions(entries: DataFrame, hint: str = DEFAULT_HINT, hours: int = DEFAULT_HOURS) -> DataFrame:
    """One subscription per mapped region, plus a region-less one for a client with a sender member.

    Lists, scalars, nulls and unparsable entries give none.
    """
    p = parse_entries(entries).where(F.col("obj").isNotNull())
    regional = p.select("client", F.explode(F.map_keys(F.col("regions_obj"))).alias("region"))
    own = p.where(F.col("has_sender")).select("client", F.lit(None).cast("string").alias("region"))
    return (
        regional.unionByName(own)
        .distinct()
        .withColumn("subject_hint", F.lit(hint))
        .withColumn("hours", F.lit(hours).cast("int"))
    )


def request_pairs(requests: DataFrame) -> DataFrame:
    """Requested pairs as typed: client trimmed, region trimmed with blank as NULL."""
    return requests.select(
        strip_ws("client").alias("client"), stripped_or_null("region").alias("region")
    )


def resolve_senders(
    pairs: DataFrame, entries: DataFrame, fallback: bool = False, legacy: DataFrame | None = None
) -> DataFrame:
    """The expected sender of each distinct pair.

    Strict: a region's own sender, or the client's sender only for a region-less
    pair.  With ``fallback`` a regional pair without its own sender takes the
    client's.  A pair without either takes its sender from ``legacy`` (client, region, sender), if given.
    Values are trimmed, case kept; blanks and non-strings are NULL.
    """
    flat = scan_registry(entries).where(~F.coalesce(F.col("legacy"), F.lit(False)) | F.col("region").isNull())
    own = flat.select("client", "region", stripped_or_null("sender").alias("own"))
    client_sender = flat.where(F.col("region").isNull()).select(
        "client", stripped_or_null("sender").alias("client_sender")
    )
    p = pairs.select("client", "region").distinct()
    out = join_null_safe(p, own, ["client", "region"], "left")
    out = out.join(client_sender, "client", "left")
    if fallback:
        sender = F.coalesce(F.col("own"), F.col("client_sender"))
    else:
        sender = F.col("own")
    out = out.select("client", "region", sender.alias("sender"))
    if legacy is None:
        return out
    old = legacy.groupBy("client", "region").agg(F.min(stripped_or_null("sender")).alias("old"))
    return join_null_safe(out, old, ["client", "region"], "left").select(
        "client", "region", F.coalesce("sender", "old").alias("sender"))


def subscription_pairs(entries: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Pairs to resolve: the planned subscriptions, plus requested pairs when given."""
    pairs = plan_subscriptions(entries).select("client", "region")
    if requests is not None:
        pairs = pairs.unionByName(request_pairs(requests))
    return pairs.distinct()


def validate_requests(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """A status per on-demand request; the first failing rule wins."""
    p = parse_entries(entries).select(
        "client", "obj", "empty", "sender_str", "regions_obj", "is_string", "string_value"
    )
    r = requests.join(p, "client", "left")
    no_entry = F.col("obj").isNull() & F.col("empty").isNull()
    empty = no_entry | F.col("empty") | (F.col("is_string") & (F.col("string_value") == ""))
    mapped = F.col("obj").isNotNull() & (F.size(F.col("regions_obj")) > 0)
    region_blank = is_blank("region")
    region_value = F.try_element_at(F.col("regions_obj"), F.col("region"))
    region_sender_ok = (F.schema_of_variant(region_value) == F.lit("STRING")) & ~is_blank(
        F.variant_get(region_value, "$", "string")
    )
    client_sender_ok = F.col("obj").isNotNull() & ~is_blank("sender_str")
    status = (
        F.when(empty, "unknown_client")
        .when(mapped & region_blank, "region_required")
        .when(mapped & ~F.coalesce(F.map_contains_key("regions_obj", F.col("region")), F.lit(False)), "unknown_region")
        .when(mapped & ~F.coalesce(region_sender_ok, F.lit(False)), "no_sender")
        .when(mapped, "ok")
        .when(~region_blank, "region_not_allowed")
        .when(~F.coalesce(client_sender_ok, F.lit(False)), "no_sender")
        .otherwise("ok")
    )
    return r.select("request_id", status.alias("status"))


def apply_registry_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Replay the admin change log in ``seq`` order and give the final registry in flat form.

    The replay is expressed with windows over each client's edits instead of a
    loop: an entry's sender and regions are decided by the last edit that set
    them after the client's last reset (a client delete, a region-less put, or
    the first put that turns a non-object entry or non-object regions into an
    object).  Invalid edits are dropped; edits that change nothing are harmless.
    """
    base = parse_entries(entries)
    init = base.select(
        F.col("client").alias("key"),
        (F.col("obj").isNotNull() & ~F.col("empty")).alias("init_obj"),
        (F.col("obj").isNotNull() & F.col("regions_obj").isNotNull()).alias("init_regions_obj"),
    )

    op = F.col("op")
    put_client, put_region = op == "put_client", op == "put_region"
    with_regions = F.coalesce(F.col("has_regions"), F.lit(False))
    valid = (
        F.when(put_client & ~with_regions, ~is_blank("client") & ~is_blank("sender"))
        .when(put_client, ~is_blank("client"))
        .when(put_region, ~is_blank("client") & ~is_blank("region") & ~is_blank("sender"))
        .when(op.isin("delete_client", "delete_region"), F.col("client").isNotNull())
        .otherwise(F.lit(False))
    )
    e = edits.where(valid).select(
        "seq",
        "op",
        F.when(op.startswith("put_"), strip_ws("client")).otherwise(F.col("client")).alias("key"),
        F.when(put_region, strip_ws("region")).otherwise(F.col("region")).alias("region"),
        strip_ws("sender").alias("sender"),
        with_regions.alias("with_regions"),
    )
    e = e.join(init, "key", "left")
    is_put = F.col("op").startswith("put_")
    is_dc = F.col("op") == "delete_client"
    before = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("dc_before", F.max(F.when(is_dc, F.col("seq"))).over(before)).withColumn(
        "put_before", F.max(F.when(is_put, F.col("seq"))).over(before)
    )
    put_after_dc = F.col("put_before") > F.coalesce(F.col("dc_before"), F.lit(-1).cast("bigint"))
    obj_before = put_after_dc | (F.col("dc_before").isNull() & F.coalesce(F.col("init_obj"), F.lit(False)))
    regions_obj_before = put_after_dc | (
        F.col("dc_before").isNull() & F.coalesce(F.col("init_regions_obj"), F.lit(False))
    )
    e = e.withColumn("obj_before", obj_before).withColumn("regions_obj_before", regions_obj_before)

    # Region reset: everything that leaves the regions map empty at once.
    resets = (
        is_dc
        | ((F.col("op") == "put_client") & ~F.col("with_regions"))
        | (is_put & ~F.col("regions_obj_before"))
    )
    # Sender events: set, cleared, or left alone (NULL event).
    sender_set = F.when((F.col("op") == "put_client") & ~is_blank("sender"), F.col("sender"))
    sender_event = (
        is_dc
        | ((F.col("op") == "put_client") & ~F.col("with_regions"))
        | ((F.col("op") == "put_client") & ~is_blank("sender"))
        | (is_put & ~F.col("obj_before"))
    )
    e = e.withColumn("is_reset", resets).withColumn("is_sender_event", sender_event).withColumn(
        "sender_value", sender_set
    )

    per_key = e.groupBy("key").agg(
        F.max(F.when(F.col("is_reset"), F.col("seq"))).alias("reset_seq"),
        F.max(F.when(is_dc, F.col("seq"))).alias("dc_seq"),
        F.max(F.when(is_put, F.col("seq"))).alias("put_seq"),
        F.max_by(F.col("sender_value"), F.when(F.col("is_sender_event"), F.col("seq"))).alias("sender_last"),
        F.max(F.when(F.col("is_sender_event"), F.col("seq"))).alias("sender_seq"),
    )

    flat0 = scan_registry(entries)
    init_client = flat0.where(F.col("region").isNull()).select(
        F.col("client").alias("key"),
        F.col("sender").alias("init_sender"),
        F.col("legacy").alias("init_legacy"),
        F.lit(True).alias("in_init"),
    )
    keys = per_key.join(init_client, "key", "full")
    exists = F.when(
        F.col("dc_seq").isNull(), F.col("in_init").isNotNull() | F.col("put_seq").isNotNull()
    ).otherwise(F.coalesce(F.col("put_seq") > F.col("dc_seq"), F.lit(False)))
    keys = keys.withColumn("exists", exists)
    client_rows = keys.where("exists").select(
        F.col("key").alias("client"),
        F.lit(None).cast("string").alias("region"),
        F.when(F.col("sender_seq").isNotNull(), F.col("sender_last")).otherwise(F.col("init_sender")).alias("sender"),
        F.when(F.col("put_seq").isNotNull(), F.lit(False)).otherwise(F.col("init_legacy")).alias("legacy"),
    )

    # Region rows: the initial ones unless a reset happened, overridden by the last region edit after it.
    reset = keys.select("key", "reset_seq")
    base_regions = (
        flat0.where(F.col("region").isNotNull())
        .withColumnRenamed("client", "key")
        .join(reset, "key", "left")
        .where(F.col("reset_seq").isNull())
        .select("key", "region", "sender", "legacy")
    )
    region_edit = (F.col("op") == "put_region") | (
        (F.col("op") == "delete_region") & F.col("obj_before") & F.col("regions_obj_before")
    )
    redits = (
        e.where(region_edit)
        .join(reset.select("key", "reset_seq"), "key", "left")
        # A put that resets the regions (on a non-object entry) still sets its own region.
        .where(
            F.col("reset_seq").isNull()
            | (F.col("seq") > F.col("reset_seq"))
            | ((F.col("seq") == F.col("reset_seq")) & (F.col("op") == "put_region"))
        )
        .groupBy("key", "region")
        .agg(
            F.max_by(F.struct((F.col("op") == "put_region").alias("present"), F.col("sender")), F.col("seq")).alias(
                "last"
            )
        )
    )
    kept_base = base_regions.join(redits, ["key", "region"], "left_anti")
    edited = redits.where(F.col("last.present")).select(
        "key", "region", F.col("last.sender").alias("sender"), F.lit(False).alias("legacy")
    )
    region_rows = (
        kept_base.unionByName(edited)
        .join(keys.where("exists").select("key"), "key", "left_semi")
        .withColumnRenamed("key", "client")
    )
    return client_rows.unionByName(region_rows)
