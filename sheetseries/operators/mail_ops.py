"""Mail operators: identities, spreadsheet attachments, allow lists, report matching, listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, is_blank, remove_ws, strip_ws
from ..sources.mailbox import latest_export, scan_mailbox

# Attachment names that are spreadsheets (matched at the end of the name, any case).
SPREADSHEET_SUFFIX = r"(?i)(\.(xlsx|xls|xlsm|xlsb|csv))$"
# The Message-ID header with the lines that continue it, which begin with a space or tab.
_MESSAGE_ID_HEADER = r"(?im)^message-id[ \t]*:([^\r\n]*(?:(?:\r\n|\r|\n)[ \t][^\r\n]*)*)"


def sender_address(smtp: Column, sender_type: Column, exchange: Column, raw: Column) -> Column:
    """SMTP address, else the resolved Exchange address of an EX sender, else the raw address."""
    return F.coalesce(
        blank_to_null(smtp),
        F.when(sender_type == "EX", blank_to_null(exchange)),
        blank_to_null(raw),
    )


def header_message_id(headers: Column) -> Column:
    """The Message-ID from raw headers, unfolded: its first ``<...>`` token, else its trimmed value."""
    value = F.regexp_replace(F.regexp_extract(headers, _MESSAGE_ID_HEADER, 1), r"[\r\n]", "")
    token = F.regexp_extract(value, r"<[^>]*>", 0)
    return F.when(token != "", token).otherwise(blank_to_null(strip_ws(value)))


def with_identity(mails: DataFrame) -> DataFrame:
    """Add ``sender``, ``internet_id``, ``search_key_hex`` and ``best_key`` to mail rows."""
    internet_id = F.coalesce(blank_to_null("internet_message_id"), header_message_id(F.col("headers")))
    key_hex = F.when(F.length("search_key") > 0, F.lower(F.hex("search_key")))
    return (
        mails.withColumn(
            "sender",
            sender_address(
                F.col("smtp_address"), F.col("sender_type"), F.col("exchange_address"), F.col("sender_address")
            ),
        )
        .withColumn("internet_id", internet_id)
        .withColumn("search_key_hex", key_hex)
        .withColumn(
            "best_key",
            F.coalesce(blank_to_null("internet_id"), blank_to_null("search_key_hex"), blank_to_null("entry_id")),
        )
    )


def identify_messages(mail: DataFrame) -> DataFrame:
    """Sender and identifiers of every mail (all classes and times), from its latest export row."""
    needed = mail.select(
        "entry_id", "exported_at", "smtp_address", "sender_type", "exchange_address", "sender_address",
        "internet_message_id", "headers", "search_key",
    )
    return with_identity(latest_export(needed)).select(
        "entry_id", "sender", "internet_id", "search_key_hex", "best_key"
    )


def spreadsheet_attachments(mails: DataFrame) -> DataFrame:
    """Each mail's spreadsheet attachments with position, name, file id and lower-case extension."""
    a = mails.select("entry_id", F.explode("attachments").alias("a")).select(
        "entry_id", "a.position", "a.name", "a.file_id"
    )
    ext = F.regexp_extract("name", SPREADSHEET_SUFFIX, 1)
    return a.where(F.col("name").isNotNull() & (ext != "")).withColumn("extension", F.lower(ext))


def with_first_spreadsheet(mails: DataFrame) -> DataFrame:
    """Add ``first_sheet``: the mail's spreadsheet attachment with the lowest position, or NULL.

    Computed on the mail row itself, so matching and file choice need no join back.
    """
    sheets = F.filter(
        "attachments", lambda a: a["name"].isNotNull() & F.regexp_like(a["name"], F.lit(SPREADSHEET_SUFFIX))
    )
    first = F.array_min(F.transform(sheets, lambda a: F.struct(a["position"], a["name"], a["file_id"])))
    return mails.withColumn("first_sheet", first)


def first_spreadsheet(mails: DataFrame) -> DataFrame:
    """Each mail's spreadsheet attachment with the lowest position (mails without one drop out)."""
    m = with_first_spreadsheet(mails).where(F.col("first_sheet").isNotNull())
    return m.select("entry_id", "first_sheet.position", "first_sheet.name", "first_sheet.file_id")


def normalized_sender(c) -> Column:
    return F.lower(strip_ws(c))


def filter_allowed(mails: DataFrame, allowed: DataFrame | None) -> DataFrame:
    """Mails whose sender, trimmed and lower-cased, is in ``allowed`` (a one-column ``sender`` list).

    ``allowed=None`` means no filter; an empty list keeps nothing; a mail without
    sender is never kept.
    """
    if allowed is None:
        return mails
    keys = allowed.select(F.col("sender").alias("__allowed")).distinct()
    return mails.join(keys, normalized_sender("sender") == F.col("__allowed"), "left_semi")


def subject_tokens(hint: Column, client: Column, region: Column) -> Column:
    """Lower-case, white-space-free tokens a matching subject must all contain."""
    pieces = F.filter(F.split(F.coalesce(hint, F.lit("")), r"[,\s]+"), lambda t: t != "")
    toks = F.concat(
        F.transform(pieces, lambda t: F.lower(t)),
        F.array(F.lower(remove_ws(client))),
        F.when(region.isNotNull(), F.array(F.lower(remove_ws(region)))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    return toks


def match_reports(
    mails: DataFrame, subscriptions: DataFrame, now: dt.datetime | None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every (subscription, mail) pair selected by sender, time window and subject tokens.

    ``subscriptions`` has client, region, subject_hint, hours and sender, and
    optionally its own clock in ``now`` (which then overrides the argument);
    NULL hours mean no time window.  The join is an equi-join on the
    normalized sender (the subscription side is small and is planned as a
    broadcast at run time); window and tokens are residual conditions.  One mail
    may match several subscriptions.  Columns named in ``carry`` are kept from
    the subscription side.
    """
    clock = F.col("now") if "now" in subscriptions.columns else F.lit(now).cast("timestamp")
    subs = subscriptions.where(~is_blank("sender")).select(
        F.col("client").alias("s_client"),
        F.col("region").alias("s_region"),
        normalized_sender("sender").alias("s_sender"),
        (clock - F.make_dt_interval(F.lit(0), F.col("hours"))).alias("s_since"),
        subject_tokens(F.col("subject_hint"), F.col("client"), F.col("region")).alias("s_tokens"),
        *[F.col(c) for c in carry],
    )
    optional = [c for c in ("best_key", "first_exported_at", "first_sheet") if c in mails.columns]
    m = mails.where(F.col("sender").isNotNull()).select(
        "entry_id", "received", "subject", "sender",
        normalized_sender("sender").alias("m_sender"),
        F.lower(remove_ws(F.coalesce(F.col("subject"), F.lit("")))).alias("m_subject"),
        *optional,
    )
    joined = m.join(subs, m["m_sender"] == subs["s_sender"])
    in_window = (
        F.col("s_since").isNull() | F.col("received").isNull() | (F.col("received") >= F.col("s_since"))
    )
    has_all = F.forall("s_tokens", lambda t: F.contains(F.col("m_subject"), t))
    return joined.where(in_window & has_all).select(
        F.col("s_client").alias("client"),
        F.col("s_region").alias("region"),
        "entry_id", "received", "subject", "sender", *optional, *carry,
    )


def newest_per_subscription(candidates: DataFrame, keys: tuple[str, ...] = ("client", "region")) -> DataFrame:
    """Per subscription, the candidate with the latest received (NULL oldest), then smaller best_key, entry_id.

    A min over an ordering struct aggregates partially before the shuffle, so a
    subscription with a huge mail history never lands whole in one task.
    """
    order = F.struct(
        F.coalesce(-F.unix_micros("received"), F.lit(2**62).cast("bigint")).alias("k0"),
        F.col("best_key").alias("k1"),
        F.col("entry_id").alias("k2"),
    )
    payload = [c for c in candidates.columns if c not in keys]
    best = candidates.groupBy(*keys).agg(
        F.min(F.struct(order.alias("o"), *[F.col(c) for c in payload])).alias("b")
    )
    return best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in payload])


def recent_mail(
    mails: DataFrame, allowed: DataFrame | None, limit: int = 20, only_with_attachments: bool = True
) -> DataFrame:
    """The newest ``limit`` allowed mails, then (only then) those with a named attachment.

    ``mails`` is a scanned, identified mailbox.  Fewer than ``limit`` rows may remain.
    """
    limit = max(1, min(50, int(limit)))
    top = (
        filter_allowed(mails, allowed)
        .orderBy(F.col("received").desc_nulls_last(), "entry_id")
        .limit(limit)
    )
    out = top.withColumn("attachment_names", attachment_names(F.col("attachments")))
    if only_with_attachments:
        out = out.where(F.size("attachment_names") > 0)
    return out.select("entry_id", "received", "subject", "sender", "best_key", "attachment_names").orderBy(
        F.col("received").desc_nulls_last(), "entry_id"
    )


def attachment_names(attachments: Column) -> Column:
    """Non-blank attachment names in position order."""
    ordered = F.array_sort(attachments, lambda a, b: F.when(a["position"] < b["position"], -1).when(
        a["position"] > b["position"], 1).otherwise(0))
    names = F.transform(ordered, lambda a: a["name"])
    return F.filter(names, lambda n: ~is_blank(n))


def recent_mail_per_client(
    mails: DataFrame, allowed_per_client: DataFrame, limit: int = 20, only_with_attachments: bool = True
) -> DataFrame:
    """The recent-mail listing of every client at once, each with its own allow list.

    A per-client top-``limit`` window is planned with a group limit, so each
    partition keeps at most ``limit`` rows per client before the shuffle.
    """
    limit = max(1, min(50, int(limit)))
    allow = allowed_per_client.select("client", F.col("sender").alias("__allowed")).distinct()
    m = mails.withColumn("__norm", normalized_sender("sender")).where(F.col("__norm").isNotNull())
    pairs = m.join(allow, m["__norm"] == allow["__allowed"]).drop("__norm", "__allowed")
    return _newest_mails(pairs, "client", limit, only_with_attachments)


def recent_mail_per_sender(mails: DataFrame, limit: int = 20, only_with_attachments: bool = True) -> DataFrame:
    """The recent-mail listing of every sender at once, whether or not the registry knows it."""
    known = mails.withColumn("sender_key", normalized_sender("sender")).where(F.col("sender_key").isNotNull())
    return _newest_mails(known, "sender_key", max(1, min(50, int(limit))), only_with_attachments)


def _newest_mails(mails: DataFrame, key: str, limit: int, only_with_attachments: bool) -> DataFrame:
    """The newest ``limit`` mails of each ``key``, then those of them with a named attachment."""
    w = Window.partitionBy(key).orderBy(F.col("received").desc_nulls_last(), "entry_id")
    top = mails.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= limit)
    out = top.withColumn("attachment_names", attachment_names(F.col("attachments")))
    if only_with_attachments:
        out = out.where(F.size("attachment_names") > 0)
    return out.select(key, "entry_id", "received", "subject", "sender", "best_key", "attachment_names")


def sender_counts(mails: DataFrame) -> DataFrame:
    """Mails per lower-cased sender (NULL counted as the empty string)."""
    return (
        mails.select(F.coalesce(F.lower("sender"), F.lit("")).alias("sender"), "entry_id")
        .groupBy("sender")
        .agg(F.countDistinct("entry_id").alias("mails"))
    )


def scanned_senders(mail: DataFrame, now: dt.datetime | None, hours: int | None = 240) -> DataFrame:
    """The mailbox scan with only sender, time and subject, so that headers and attachments are never read."""
    sender = sender_address(*[F.col(c) for c in ("smtp_address", "sender_type", "exchange_address", "sender_address")])
    return scan_mailbox(mail.select(
        "entry_id", "exported_at", "item_class", "received", "subject", "smtp_address", "sender_type", "exchange_address",
        "sender_address"), now, hours).select("entry_id", "received", "subject", sender.alias("sender"))


def scanned_identified(mail: DataFrame, now: dt.datetime | None, hours: int | None = 240) -> DataFrame:
    """The mailbox scan with identities and first spreadsheet added: the input of matching and listings."""
    return with_first_spreadsheet(with_identity(scan_mailbox(mail, now, hours)))


# The same results stated in DuckDB SQL over the input tables (views named after them), for the tests.
_LATEST_EXPORT_SQL = """
SELECT * FROM mail_items QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY exported_at DESC) = 1"""
_SENDER_SQL = r"""coalesce(
    CASE WHEN NOT regexp_matches(coalesce(smtp_address, ''), '^\s*$') THEN smtp_address END,
    CASE WHEN sender_type = 'EX' AND NOT regexp_matches(coalesce(exchange_address, ''), '^\s*$')
         THEN exchange_address END,
    CASE WHEN NOT regexp_matches(coalesce(sender_address, ''), '^\s*$') THEN sender_address END)"""

IDENTIFY_MESSAGES_SQL = rf"""
WITH l AS ({_LATEST_EXPORT_SQL}),
h AS (
  SELECT *, {_SENDER_SQL} AS sender,
         regexp_replace(regexp_extract(coalesce(headers, ''),
           '(?im)^message-id[ \t]*:([^\r\n]*(?:(?:\r\n|\r|\n)[ \t][^\r\n]*)*)', 1), '[\r\n]', '', 'g') AS rest
  FROM l
),
i AS (
  SELECT entry_id, sender,
         coalesce(
           CASE WHEN NOT regexp_matches(coalesce(internet_message_id, ''), '^\s*$') THEN internet_message_id END,
           nullif(regexp_extract(rest, '<[^>]*>', 0), ''), nullif(trim(rest), '')
         ) AS internet_id,
         CASE WHEN octet_length(search_key) > 0 THEN lower(hex(search_key)) END AS search_key_hex
  FROM h
)
SELECT entry_id, sender, internet_id, search_key_hex,
       coalesce(CASE WHEN NOT regexp_matches(coalesce(internet_id, ''), '^\s*$') THEN internet_id END,
                search_key_hex, entry_id) AS best_key
FROM i"""

SENDER_COUNTS_SQL = f"""
WITH l AS ({_LATEST_EXPORT_SQL})
SELECT coalesce(lower({_SENDER_SQL}), '') AS sender, count(DISTINCT entry_id) AS mails
FROM l
WHERE item_class = 43 AND (received IS NULL OR received >= TIMESTAMPTZ '2026-08-22 00:00:00+00')
GROUP BY 1"""
