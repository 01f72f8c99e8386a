"""Explicit schemas for everything the library reads. No reader infers types."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_ID = LongType()
_INSTANT = TimestampType()


def _struct_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in field_types.items()]


# Posting fields, in the column order used by every file.
POSTING_FIELDS = (
    "job_title",
    "company_name",
    "location",
    "job_type",
    "experience_level",
    "education_req",
    "salary_range",
    "job_requirements",
    "job_responsibilities",
    "posted_date",
    "source_platform",
)

POSTING = StructType([StructField(name, _TEXT) for name in POSTING_FIELDS])

_INGESTION_FIELDS = _struct_fields(row_id=_ID, collected_at=_INSTANT)
_DERIVED_FIELDS = _struct_fields(
    education_min=_TEXT,
    salary_avg_numeric=DoubleType(),
    experience_group=_TEXT,
    req_sales=_INT,
    req_excel_office=_INT,
    req_komunikasi=_INT,
    req_english=_INT,
)

RAW_POSTING = StructType(_INGESTION_FIELDS + POSTING.fields)
CLEANED_POSTING = StructType(RAW_POSTING.fields + _DERIVED_FIELDS)
CLEANED_FIELDS = POSTING_FIELDS + tuple(field.name for field in _DERIVED_FIELDS)

FETCH_LOG = StructType(
    _struct_fields(
        fetch_id=_ID,
        crawl_id=_ID,
        url=_TEXT,
        fetched_at=_INSTANT,
        http_status=_INT,
        body=_TEXT,
    )
)
FETCH_LOG_NAMES = (
    "state_list_pages",
    "state_detail_pages",
    "api_responses",
    "sitemap_files",
    "public_pages",
    "card_list_pages",
    "card_detail_pages",
)

DELIVERED_FILE = StructType(
    _struct_fields(
        file_id=_ID, file_name=_TEXT, file_format=_TEXT, written_at=_INSTANT, body=_TEXT
    )
)
WEB_PAGE = StructType(_struct_fields(page_id=_ID, url=_TEXT, html=_TEXT))

RULE_TABLES = {
    "keyword_rules": StructType(
        _struct_fields(rule_id=_ID, rule_set=_TEXT, keyword=_TEXT, category=_TEXT)
    ),
    "skill_vocab": StructType(
        _struct_fields(term_id=_ID, vocab=_TEXT, term=_TEXT, skill_type=_TEXT)
    ),
    "skill_patterns": StructType(
        _struct_fields(
            pattern_id=_ID, pattern_set=_TEXT, skill=_TEXT, skill_type=_TEXT, word=_TEXT
        )
    ),
}

# The ``skill_type`` values that the analyses distinguish.
HARD_SKILL = "Hard Skill"
SOFT_SKILL = "Soft Skill"
