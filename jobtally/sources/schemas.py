"""Explicit schemas for every table and message. The library never infers a schema.

Column names match the stored tables, including their misspellings.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from jobtally.errors import SchemaMismatchError

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def build_schema(*parts: str | StructType) -> StructType:
    """Combine schemas and ``"name type, ..."`` strings into one schema; types default to string."""
    fields = []
    for part in parts:
        if isinstance(part, StructType):
            fields.extend(part)
            continue
        for column in part.split(","):
            name, _, type_name = column.strip().partition(" ")
            fields.append(StructField(name, _TYPES[type_name or "string"]))
    return StructType(fields)


def enforce_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Validate column names and types without casting, and return ``df`` in schema column order."""
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name in actual or field.name not in optional
    }
    if actual != expected:
        raise SchemaMismatchError(
            f"missing columns {sorted(expected.items() - actual.items())}, "
            f"unexpected columns {sorted(actual.items() - expected.items())}"
        )
    return df if list(actual) == list(expected) else df.select(*expected)


TRACKING_SCHEMA = build_schema(
    """create_time, bid int, bn, campaign_id bigint, cd int, custom_track, de, dl, dt, ed, ev int,
    group_id bigint, id, job_id bigint, md, publisher_id bigint, rl, sr, ts, tz int, ua, uid,
    utm_campaign, utm_content, utm_medium, utm_source, utm_term, v int, vp"""
)

TOPIC_MESSAGE_SCHEMA = build_schema(
    "msg_offset bigint, msg_partition int, msg_time timestamp, msg_key, msg_value"
)

# The JSON payload of a message value, without and with the event's unique key.
EVENT_PAYLOAD_SCHEMA = build_schema(
    """ts, job_id bigint, custom_track, bid double, campaign_id bigint, group_id bigint,
    publisher_id bigint, source"""
)
KEYED_EVENT_PAYLOAD_SCHEMA = build_schema("create_time", EVENT_PAYLOAD_SCHEMA)

# The fact table as stored in the warehouse database.
WAREHOUSE_FACT_SCHEMA = build_schema(
    """id bigint, job_id bigint, dates, hours int, disqualified_application int,
    qualified_application int, conversion int, company_id bigint, group_id bigint,
    campaign_id bigint, publisher_id bigint, bid_set double, clicks int, spend_hour double,
    sources, updated_at timestamp"""
)

# The fifteen columns that a load writes; the warehouse generates the row id.
FACT_SCHEMA = build_schema(
    """job_id bigint, dates, hours int, publisher_id bigint, campaign_id bigint, group_id bigint,
    company_id bigint, clicks bigint, conversion bigint, qualified_application bigint,
    disqualified_application bigint, spend_hour double, bid_set double, sources,
    updated_at timestamp"""
)


def _build_back_office_schema(columns: str) -> StructType:
    return build_schema(
        "id bigint, created_by, created_date, last_modified_by, last_modified_date, is_active",
        columns,
    )


TABLE_SCHEMAS = {
    "tracking": TRACKING_SCHEMA,
    "topic_messages": TOPIC_MESSAGE_SCHEMA,
    "hourly_facts": WAREHOUSE_FACT_SCHEMA,
    "jobs": _build_back_office_schema(
        """title, description, work_schedule, radius_unit, location_state, location_list,
        role_location, resume_option, budget, status, error, template_question_id,
        template_question_name, question_form_description, redirect_url, start_date, end_date,
        close_date, group_id, minor_id, campaign_id, company_id, history_status, ref_id"""
    ),
    "job_groups": _build_back_office_schema(
        "name, budget_group, status, company_id, campaign_id, number_of_pacing"
    ),
    "campaigns": _build_back_office_schema(
        """campaign_name, budget_total, unit_budget, start_date, end_date, close_date,
        campaign_status, background_status, pacing_unit, company_id, number_of_pacing,
        recommend_budget, import_xml_url, bid_set, ats_type, ats_data"""
    ),
    "companies": _build_back_office_schema(
        """name, is_agree_conditon, is_agree_sign_deal, sign_deal_user, billing_id, manage_type,
        customer_type, status, publisher_id, flat_rate, percentage_of_click, logo"""
    ),
    "publishers": _build_back_office_schema(
        """publisher_name, email, access_token, publisher_type, publisher_status,
        publisher_frequency, curency, time_zone, cpc_increment, bid_reading, min_bid, max_bid,
        countries, data_sharing"""
    ),
    "job_locations": _build_back_office_schema(
        "city_id, job_id, main_location, radius, reference_id, reference_url"
    ),
    "applications": _build_back_office_schema(
        """first_name, last_name, phone_number, city, postal_code, status, cv_url, is_review,
        is_match, is_contacted, is_rejected, score, email, job_id, user_id, conversation_id,
        country, is_notification_email, is_notification_sms, publisher_id"""
    ),
    "chat_threads": _build_back_office_schema("name, description"),
    "users": _build_back_office_schema(
        """user_name, password, email, company_id, phone, user_type, status, login_type,
        profile_id, user_client_permission_id"""
    ),
    "user_companies": _build_back_office_schema("user_id, company_id"),
    "user_roles": _build_back_office_schema("user_id, role_id, status"),
}
