"""Strict parsing of the JSON traffic feed and the CSV catalogue upload.

Fields are first parsed as strings, because Spark's typed parsers are too permissive for the warehouse
and cannot distinguish a missing value from an invalid one. Each message then gets a ``status`` and
retains its raw text for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import with_pushdown_barrier, folded
from voucherbook.operators.lookup import lookup
from voucherbook.quality.constraints import any_null
from voucherbook.sources.schemas import (
    ALIASES,
    DEFAULTS,
    MAX_LENGTH,
    SKU,
    TRAFFIC_DAILY,
    Table,
)

STATUS_OK = "ok"

TRAFFIC_FIELDS = tuple(name for name in TRAFFIC_DAILY.columns if name != "created_at")
UPLOAD_FIELDS = tuple(
    name
    for name in SKU.columns
    if name not in ("sku_type", "platform_subsidy_cap", "created_at")
)

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A quoted field with inner quotes doubled, or an unquoted one. Possessive quantifiers keep long fields safe.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}


def _typed(name: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    text = F.col(name)
    if data_type == "string":
        return F.when(F.length(text) <= MAX_LENGTH[name], text)
    pattern = (
        _DATE_PATTERN
        if data_type == "date"
        else _DECIMAL_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def _cast_and_validate(
    messages: DataFrame, table: Table, fields: tuple[str, ...], parse_error: Column
) -> DataFrame:
    """Cast the string ``fields`` and add ``status``. The fields are set to null unless the status is ``ok``."""
    typed = F.col("_typed")
    has_invalid_value = F.array_contains(
        F.array(*[F.col(name).isNotNull() & typed[name].isNull() for name in fields]),
        True,
    )
    status = (
        parse_error.when(any_null(table.required), "missing_value")
        .when(has_invalid_value, "bad_value")
        .otherwise(STATUS_OK)
    )
    values = F.struct(
        *[_typed(name, table.columns[name]).alias(name) for name in fields]
    )
    return (
        messages.withColumn("_typed", with_pushdown_barrier(values))
        .withColumn("status", with_pushdown_barrier(status))
        .withColumns(
            {name: F.when(F.col("status") == STATUS_OK, typed[name]) for name in fields}
        )
    )


def _string_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def _json_field(name: str) -> Column:
    """Return the field's string value if its key is present, even if null; otherwise use its alias or default."""
    parsed_fields = F.col("_fields")
    fallback = (
        parsed_fields[ALIASES[name]]
        if name in ALIASES
        else F.lit(DEFAULTS.get(name)).cast("string")
    )
    return F.when(F.array_contains("_names", name), parsed_fields[name]).otherwise(
        fallback
    )


def conform_traffic_feed(feed: DataFrame) -> DataFrame:
    """Parse each distinct message into a traffic record. Missing counts default to 0; explicit nulls are kept.

    Spark's parser rejects nesting beyond 1,000 levels and numbers of over 1,000 digits; such payloads
    are marked ``malformed``.
    """
    schema = _string_schema((*TRAFFIC_FIELDS, *ALIASES.values(), "_damaged"))
    # Spark stops parsing after the first JSON value, so wrap the payload in an array to detect trailing content.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), "payload", F.lit(",0]"))
    ).eqNullSafe(2)
    is_object = (
        F.col("_names").isNotNull()
        & F.col("_fields._damaged").isNull()
        & is_single_value
    )
    messages = (
        feed.distinct()
        .withColumn(
            "_fields",
            with_pushdown_barrier(F.from_json("payload", schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("_names", F.json_object_keys("payload"))
        .withColumns({name: _json_field(name) for name in TRAFFIC_FIELDS})
        .withColumns({name: folded(name) for name in ("channel", "account_type")})
    )
    validated = _cast_and_validate(
        messages, TRAFFIC_DAILY, TRAFFIC_FIELDS, F.when(~is_object, "malformed")
    )
    return validated.select(*feed.columns, "status", *TRAFFIC_FIELDS)


def _unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def read_sku_upload(upload: DataFrame) -> DataFrame:
    """Parse each distinct upload row into a SKU record. Values are not trimmed; extra decimal places are rounded."""
    line = F.col("csv_line")
    has_all_fields = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(UPLOAD_FIELDS) - 1}}}\z"
    )
    # Split with a regex: Spark's CSV parser treats U+FFFF as end of input and then corrupts the next line.
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    parse_error = F.when(F.col("_fields").isNull(), "malformed").when(
        F.col("sku_id") == "sku_id", "header"
    )
    lines = (
        upload.distinct()
        .withColumn(
            "_fields",
            with_pushdown_barrier(
                F.when(has_all_fields, F.transform(fields, _unquote_csv_field))
            ),
        )
        .withColumns(
            {name: F.col("_fields")[index] for index, name in enumerate(UPLOAD_FIELDS)}
        )
    )
    return _cast_and_validate(lines, SKU, UPLOAD_FIELDS, parse_error).select(
        *upload.columns, "status", *UPLOAD_FIELDS
    )


def reject_unknown_shops(
    messages: DataFrame, message_id_col: str, shop: DataFrame
) -> DataFrame:
    """Set the status to ``unknown_shop`` on otherwise valid messages whose ``shop_id`` is not in ``shop``."""
    is_unknown_shop = (F.col("status") == STATUS_OK) & F.col("_known").isNull()
    return (
        lookup(
            messages,
            shop.select("shop_id", F.lit(True).alias("_known")),
            ["shop_id"],
            spread_by=[message_id_col],
        )
        .withColumn(
            "status", F.when(is_unknown_shop, "unknown_shop").otherwise(F.col("status"))
        )
        .select(messages.columns)
    )
