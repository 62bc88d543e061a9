"""The client registry: one JSON document per client, in several historical shapes.

An entry may be an object ``{"sender": s, "regions": {region: sender}}`` with
either part missing, a legacy object whose ``regions`` is a list, a bare legacy
list of regions, an empty ``{}`` or ``[]``, a scalar, JSON null or unparsable
text.  ``parse_entries`` turns the text into a VARIANT once; everything else
reads typed members from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add typed views of each entry: its kind, members, regions and whether it is empty.

    Columns added: ``obj`` (members as map<string, variant> when an object),
    ``arr`` (elements when a list), ``empty`` (NULL/unparsable/JSON null/{}/[]),
    ``sender_str`` (the sender member when it is a JSON string, as stored),
    ``has_sender`` (the object has a sender member of any value),
    ``regions_obj`` (the regions member when an object) and ``regions_arr``
    (the regions member when a list).
    """
    v = F.try_parse_json("entry")
    df = entries.withColumn("__v", v)
    v = F.col("__v")
    obj = _get(v, "$", "map<string,variant>")
    arr = _get(v, "$", "array<variant>")
    sender_v = F.try_element_at(obj, F.lit("sender"))
    regions_v = F.try_element_at(obj, F.lit("regions"))
    return (
        df.withColumn("obj", obj)
        .withColumn("arr", arr)
        .withColumn(
            "empty",
            v.isNull()
            | F.coalesce(F.schema_of_variant(v) == F.lit("VOID"), F.lit(False))
            | F.coalesce(F.size(obj) == 0, F.lit(False))
            | F.coalesce(F.size(arr) == 0, F.lit(False)),
        )
        .withColumn("has_sender", F.coalesce(F.map_contains_key(obj, F.lit("sender")), F.lit(False)))
        .withColumn("sender_str", F.when(_is_string(sender_v), F.variant_get(sender_v, "$", "string")))
        .withColumn("regions_obj", _get(regions_v, "$", "map<string,variant>"))
        .withColumn("regions_arr", _get(regions_v, "$", "array<variant>"))
        .withColumn("is_string", _is_string(v))
        .withColumn("string_value", F.when(_is_string(v), F.variant_get(v, "$", "string")))
        .drop("__v")
    )


def _string_elements(arr: Column) -> Column:
    """The string elements of a variant list, as strings, in order."""
    strings = F.filter(arr, lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    return F.transform(strings, lambda e: F.variant_get(e, "$", "string"))


def flatten_registry(parsed: DataFrame) -> DataFrame:
    """Flat registry: one client row (region NULL) plus one row per region of each client.

    ``legacy`` is true for regions from a list (and for the client row of a bare
    list entry), false for configured regions, and NULL for an empty entry.
    """
    is_obj = F.col("obj").isNotNull() & ~F.col("empty")
    is_list = F.col("arr").isNotNull() & ~F.col("empty")
    client_rows = parsed.select(
        "client",
        F.lit(None).cast("string").alias("region"),
        F.when(is_obj, F.col("sender_str")).alias("sender"),
        F.when(F.col("empty"), F.lit(None).cast("boolean"))
        .when(is_list, F.lit(True))
        .otherwise(F.lit(False))
        .alias("legacy"),
    )
    mapped = parsed.where(is_obj & F.col("regions_obj").isNotNull()).select(
        "client", F.explode("regions_obj").alias("region", "__s")
    ).select(
        "client",
        "region",
        F.when(_is_string(F.col("__s")), F.variant_get("__s", "$", "string")).alias("sender"),
        F.lit(False).alias("legacy"),
    )
    listed = (
        parsed.where(is_obj & F.col("regions_arr").isNotNull())
        .select("client", _string_elements(F.col("regions_arr")).alias("__r"))
        .unionByName(parsed.where(is_list).select("client", _string_elements(F.col("arr")).alias("__r")))
        .select("client", F.explode(F.array_distinct("__r")).alias("region"))
        .select("client", "region", F.lit(None).cast("string").alias("sender"), F.lit(True).alias("legacy"))
    )
    return client_rows.unionByName(mapped).unionByName(listed)


def scan_registry(entries: DataFrame) -> DataFrame:
    """Every registry entry flattened to a client row plus region rows (client kept exactly)."""
    return flatten_registry(parse_entries(entries))


def read_registry_entries(spark, path: str) -> DataFrame:
    """The registry table at ``path``; a missing or unreadable registry is empty, not a failure."""
    from pyspark.errors import AnalysisException

    from ..schemas import TABLES

    try:
        df = spark.read.schema(TABLES["registry_entries"]).parquet(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException:
        return spark.createDataFrame([], TABLES["registry_entries"])


def registry_documents(flat: DataFrame) -> DataFrame:
    """Flat registry back to one JSON document per client (the registry's stored form).

    A client with configured regions or a sender becomes ``{"sender": ..., "regions": {...}}``;
    a bare legacy list stays a list; an empty entry becomes ``{}``.
    """
    rows = flat.groupBy("client").agg(
        F.max(F.when(F.col("region").isNull(), F.col("sender"))).alias("sender"),
        F.max(F.when(F.col("region").isNull(), F.col("legacy"))).alias("legacy"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("region").isNotNull() & ~F.col("legacy"), F.struct("region", "sender")))
        ).alias("regions"),
        F.array_sort(F.collect_list(F.when(F.col("region").isNotNull() & F.col("legacy"), F.col("region")))).alias(
            "listed"
        ),
    )
    configured = F.to_json(F.struct(F.col("sender"), F.col("regions")))
    listed = F.to_json(F.struct(F.col("sender"), F.col("listed").alias("regions")))
    obj = F.when((F.size("regions") == 0) & (F.size("listed") > 0), listed).otherwise(configured)
    entry = (
        F.when(F.col("legacy").isNull(), F.lit("{}"))
        .when(F.col("legacy"), F.to_json(F.col("listed")))
        .otherwise(obj)
    )
    return rows.select("client", entry.alias("entry"))
