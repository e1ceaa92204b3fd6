"""Declared schemas of the engine's input and output tables.

Every field is declared nullable: required fields are enforced by the
conform jobs (``rosterline.sources.conform``), not by the reader, so a bad
row is quarantined instead of failing a whole scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TENANT = ("country", "company", "business_model")

COMMERCIAL_STRUCTURE = _schema(
    ("country", _I), ("company", _I), ("business_model", _I),
    ("structure_level", _I), ("structure_code", _I), ("structure_name", _S),
    ("parent_structure_level", _I), ("parent_structure_code", _I),
    ("operational_cycle", _I), ("start_date", _TS), ("end_date", _TS),
)

BUSINESS_RELATION = _schema(
    ("country", _I), ("company", _I), ("business_model", _I),
    ("brm_person_uid", _S), ("structure_level", _I), ("structure_code", _I),
    ("person_code", _L), ("business_status_code", _I), ("cycle", _I),
    ("name", _S), ("function", _I), ("role", _I), ("created_at", _TS),
)

BRM_PERSON = _schema(("brm_person_uid", _S), ("person_uid", _S))

PERSON_PROFILE = _schema(
    ("person_id", _S), ("country_id", _I), ("business_model_id", _I),
    ("birthday", _DT), ("gender_id", _I), ("registration_status_id", _I),
    ("registration_substatus_id", _I),
)

RECOMMENDED_SALES_HIERARCHY = _schema(("person_id", _S), ("sales_hierarchy_cycle", _I))

CONSULTANT_INDEX = _schema(
    ("country", _I), ("company", _I), ("business_model", _I),
    ("consultant_code", _L), ("operational_cycle", _I), ("index_code", _I),
    ("index_value", _D),
)

SALES_CONSULTANT_ORDER = _schema(
    ("country_code", _S), ("company_id", _I), ("business_model_id", _I),
    ("person_id", _S), ("order_number", _L), ("order_uid", _S),
    ("order_date", _TS), ("order_cycle", _I), ("status_id", _I),
)

DEBIT_TITLES = _schema(
    ("company_id", _I), ("country_code", _S), ("business_model_id", _I),
    ("person_id", _S), ("order_uid", _S), ("due_date", _TS), ("paid", _B),
)

PERSON_SUBSEGMENTATION = _schema(
    ("country", _I), ("company", _I), ("business_model", _I),
    ("person_id", _S), ("subsegmentation_id", _L), ("status", _B),
    ("row_uid", _S), ("created_at", _TS), ("created_by", _S),
)

SEGMENTATION_CATEGORY = _schema(
    ("segmentationcategory_id", _L), ("segmentationcategory_name", _S),
)

SEGMENTATION = _schema(
    ("country", _I), ("company", _I), ("business_model", _I),
    ("segmentation_uid", _S), ("segmentation_id", _L),
    ("segmentation_type", _I), ("segmentationcategory_id", _L),
)

SUBSEGMENTATION = _schema(
    ("segmentation_uid", _S), ("subsegmentation_uid", _S),
    ("subsegmentation_id", _L), ("subsegmentation_function", _S),
    ("execution_period", _I), ("execution_multiple", _B),
    ("index_code", _I), ("index_value", _D),
)

DATAMART_PARAMETERS = _schema(
    ("priority", _I), ("table_name", _S), ("load_sql", _S),
    ("data_mart", _S), ("dependent_table", _S),
)

# Output tables.

ENGINE_LOG_APPLICATION = _schema(
    ("application_id", _S), ("history_date", _DT), ("hour_range", _I),
    ("engine_id", _L), ("uuid", _S), ("payload", _S), ("process_date", _TS),
)

MATERIALISATION_LOG = _schema(
    ("action", _S), ("process", _S), ("started_at", _TS), ("finished_at", _TS),
    ("data_mart", _S), ("origin_table", _S), ("destination_table", _S),
    ("location", _S), ("status", _S), ("sql_text", _S),
)

INGESTION_LOG = _schema(
    ("started_at", _TS), ("finished_at", _TS), ("data_mart", _S),
    ("table_name", _S), ("note", _S), ("origin_count", _L),
    ("destination_count", _L), ("status", _S), ("sql_text", _S),
    ("counts_match", _B),
)

TABLES: dict[str, T.StructType] = {
    "commercial_structure": COMMERCIAL_STRUCTURE,
    "business_relation": BUSINESS_RELATION,
    "brm_person": BRM_PERSON,
    "person_profile": PERSON_PROFILE,
    "recommended_sales_hierarchy": RECOMMENDED_SALES_HIERARCHY,
    "consultant_index": CONSULTANT_INDEX,
    "sales_consultant_order": SALES_CONSULTANT_ORDER,
    "debit_titles": DEBIT_TITLES,
    "person_subsegmentation": PERSON_SUBSEGMENTATION,
    "segmentation_category": SEGMENTATION_CATEGORY,
    "segmentation": SEGMENTATION,
    "subsegmentation": SUBSEGMENTATION,
    "datamart_parameters": DATAMART_PARAMETERS,
}

# Columns that must be present for a row to be usable; everything else may
# be null.  Order matters: a quarantined row names its first missing column.
REQUIRED: dict[str, tuple[str, ...]] = {
    "commercial_structure": (
        "country", "company", "business_model", "structure_level",
        "structure_code", "structure_name", "parent_structure_level",
        "parent_structure_code", "operational_cycle", "start_date", "end_date",
    ),
    "business_relation": (
        "country", "company", "business_model", "brm_person_uid",
        "structure_level", "structure_code", "business_status_code", "cycle",
        "name", "function", "role", "created_at",
    ),
    "brm_person": ("brm_person_uid", "person_uid"),
    "person_profile": (
        "person_id", "country_id", "birthday", "gender_id",
        "registration_status_id",
    ),
    "recommended_sales_hierarchy": ("person_id", "sales_hierarchy_cycle"),
    "consultant_index": (
        "country", "company", "business_model", "consultant_code",
        "operational_cycle", "index_code", "index_value",
    ),
    "sales_consultant_order": (
        "country_code", "company_id", "person_id", "order_number",
        "order_uid", "order_date", "order_cycle",
    ),
    "debit_titles": (
        "company_id", "country_code", "business_model_id", "person_id",
        "order_uid", "paid",
    ),
    "person_subsegmentation": (
        "country", "company", "business_model", "person_id",
        "subsegmentation_id", "status", "row_uid", "created_at", "created_by",
    ),
}
