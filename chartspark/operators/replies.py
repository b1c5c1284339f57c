"""Serialize documents to JSON replies, and parse stored replies back into documents."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from chartspark.functions.lists import count_items, or_empty, collect_sorted_list
from chartspark.operators.documents import document_schema
from chartspark.profiles import HEADER_FIELDS, PROFILES, Profile
from chartspark.sources.files import OMIT_NULLS
from chartspark.sources.schemas import BOOLEAN, TEXT, columns

_ACRONYMS = {"id", "mrn", "gc", "dpjp", "los"}
_DOCUMENT_FIELDS = {"sections"}.union(
    *(profile.header_fields for profile in PROFILES.values())
)
_EMPTY_REPLY_PATTERN = r'^\s*(\[\s*\]|\{\s*"Visits"\s*:\s*\[\s*\]\s*\})\s*\z'


def to_json_key(name: str) -> str:
    """Convert snake_case to PascalCase with uppercase acronyms: ``los_in_day`` to ``LOSInDay``."""
    return "".join(
        w.upper() if w in _ACRONYMS else w.capitalize() for w in name.split("_")
    )


def json_schema(profile: Profile) -> StructType:
    """Return ``document_schema`` with its fields renamed to the profile's JSON keys."""
    *header, sections = document_schema(profile)
    pascal_case_fields = HEADER_FIELDS if profile.pascal_case_header else ()
    header_types = {
        to_json_key(c.name) if c.name in pascal_case_fields else c.name: c.dataType
        for c in header
    }
    section_schema = columns(
        **{to_json_key(c.name): c.dataType for c in sections.dataType.elementType}
    )
    return columns(**header_types, **{profile.sections_key: ArrayType(section_schema)})


def to_json_struct(profile: Profile) -> Column:
    """Pack a row's document columns into a struct that matches ``json_schema``."""
    return struct(*profile.header_fields, "sections").cast(json_schema(profile))


def serialize_replies(
    requests: DataFrame,
    documents: DataFrame,
    key: str,
    order: Sequence[str],
    profile: Profile,
) -> DataFrame:
    """Build one JSON reply per request from the documents matching ``key``, sorted by ``order``.

    A reply is a single string, so each key must have a bounded number of documents.
    """
    document_json = to_json(to_json_struct(profile), OMIT_NULLS).alias("text")
    aggregated_df = documents.groupBy(key).agg(
        collect_sorted_list(struct("visit_id", document_json), *order).alias(
            "documents"
        ),
        F.sum(count_items("sections")).alias("section_count"),
    )
    prefix, suffix = (
        (f'{{"{profile.reply_root}":[', "]}") if profile.reply_root else ("[", "]")
    )
    reply_json = concat(lit(prefix), array_join("documents.text", ","), lit(suffix))
    return requests.join(aggregated_df, key, "left").select(
        *requests.columns,
        or_empty("documents.visit_id").alias("visit_ids"),
        coalesce("section_count", lit(0)).alias("section_count"),
        coalesce(reply_json, lit(profile.empty_reply)).alias("json_result"),
    )


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Parse each ``json_result`` using the schema of the profile in its ``profile`` column.

    Returns the same rows as ``parse_replies``; fields missing from a profile's schema are null.
    """
    profile_name = col("profile")
    dfs = [
        parse_replies(replies.where(profile_name == p.name), p)
        for p in PROFILES.values()
    ]
    unknown_profile_df = _rename_conflicting_columns(
        replies.where(profile_name.isNull() | ~profile_name.isin(*PROFILES))
    ).drop("json_result")
    dfs.append(unknown_profile_df.withColumn("parse_error", lit("unknown_profile")))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def parse_replies(replies: DataFrame, profile: Profile) -> DataFrame:
    """Parse ``json_result`` into one typed row per visit, keeping the reply's other columns.

    Empty replies in any format produce no rows. A malformed reply, or a visit without an id,
    produces a row with ``parse_error`` set, so corrupt data is never mistaken for an empty history.
    Reply columns whose names conflict with a document field get the prefix ``reply_``.
    """
    reply_json = col("json_result")
    replies = _rename_conflicting_columns(replies)
    passthrough_columns = [name for name in replies.columns if name != "json_result"]
    exploded_df = (
        replies.where(~reply_json.rlike(_EMPTY_REPLY_PATTERN))
        .select(
            *passthrough_columns, _parse_reply_json(reply_json, profile).alias("parsed")
        )
        .select(
            *passthrough_columns,
            explode(_visits_or_placeholder(profile)).alias("visit"),
        )
    )
    return exploded_df.withColumn(
        "visit", col("visit").cast(document_schema(profile))
    ).select(
        *passthrough_columns,
        "visit.*",
        when(isnull("visit.visit_id"), "malformed_reply").alias("parse_error"),
    )


def fail_on_parse_error(visits: DataFrame) -> DataFrame:
    """Fail the job on any parse error instead of reporting it in the ``parse_error`` column."""
    error = raise_error(concat(lit("cannot read a stored reply: "), "parse_error"))
    return visits.where(when(isnull("parse_error"), True).otherwise(error)).drop(
        "parse_error"
    )


def _rename_conflicting_columns(replies: DataFrame) -> DataFrame:
    conflicting_columns = _DOCUMENT_FIELDS.intersection(replies.columns)
    return replies.withColumnsRenamed(
        {name: f"reply_{name}" for name in conflicting_columns}
    )


def _parse_reply_json(reply_json: Column, profile: Profile) -> Column:
    visits_type = ArrayType(json_schema(profile))
    reply_type = (
        columns(**{profile.reply_root: visits_type})
        if profile.reply_root
        else visits_type
    )
    # The parser stops after the first value, so append a sentinel field to detect trailing garbage.
    wrapped_json = concat(lit('{"reply":'), reply_json, lit(',"whole":true}'))
    schema = columns(reply=reply_type, whole=BOOLEAN, damaged=TEXT)
    return from_json(wrapped_json, schema, {"columnNameOfCorruptRecord": "damaged"})


def _visits_or_placeholder(profile: Profile) -> Column:
    """Return the parsed visits, or an array with a single null if the reply is malformed."""
    reply = col("parsed.reply")
    visits = reply[profile.reply_root] if profile.reply_root else reply
    is_well_formed = col("parsed.whole") & isnull("parsed.damaged")
    return coalesce(when(is_well_formed, visits), array(lit(None)))
