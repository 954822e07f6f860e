"""Column names and declared schemas of the lender's tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def as_text(schema: StructType, *names: str) -> StructType:
    """Return a copy of ``schema`` with the named fields (all fields by default) typed as strings."""
    return _build_schema(
        **{f.name: TEXT if not names or f.name in names else f.dataType for f in schema}
    )


_MEASURE_TYPES = {
    "installment": DOUBLE,
    "log_annual_inc": DOUBLE,
    "int_rate": DOUBLE,
    "dti": DOUBLE,
    "fico": INT,
    "revol_util": DOUBLE,
}
_LOAN_TYPES = {"id": TEXT, "purpose": TEXT, **_MEASURE_TYPES, "not_fully_paid": INT}
_APPRAISAL_FEATURE_TYPES = {
    "floor_area": DOUBLE,
    "lot_area": DOUBLE,
    "rooms": INT,
    "age_years": INT,
    "distance_km": DOUBLE,
    "local_income": DOUBLE,
}

ROW_ID = "row_id"
APPLICATION_ID = "application_id"
PURPOSE = "purpose"
RATE = "int_rate"
LABEL = "not_fully_paid"
MEASURES = tuple(_MEASURE_TYPES)
LOAN_FIELDS = tuple(_LOAN_TYPES)
APPRAISAL_FEATURES = tuple(_APPRAISAL_FEATURE_TYPES)

LOAN_RECORD_SCHEMA = _build_schema(**_LOAN_TYPES)
BRANCH_RECORD_SCHEMA = _build_schema(**_LOAN_TYPES, note=TEXT)
LOAN_FEED_SCHEMA = _build_schema(
    **_LOAN_TYPES,
    broker_id=BIGINT,
    issued_on=DateType(),
    updated_at=TimestampType(),
    note=TEXT
)
APPLICATION_SCHEMA = _build_schema(
    application_id=BIGINT,
    submitted_at=TimestampType(),
    purpose=TEXT,
    **_MEASURE_TYPES,
    broker_id=BIGINT
)
LEDGER_SCHEMA = _build_schema(id=BIGINT, name=TEXT, amount=INT)

TABLE_SCHEMAS = {
    "loans": LOAN_FEED_SCHEMA,
    "loan_csv_lines": _build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT),
    "branch_exports": _build_schema(file_name=TEXT, file_text=TEXT),
    "loan_intake": as_text(LOAN_RECORD_SCHEMA),
    "staged_loans": _build_schema(
        row_id=BIGINT,
        purpose=TEXT,
        **_MEASURE_TYPES,
        not_fully_paid=INT,
        broker_id=BIGINT
    ),
    "applications": APPLICATION_SCHEMA,
    "backtest_scores": _build_schema(
        loan_no=BIGINT, scorecard=TEXT, label=INT, prediction=INT, probability=DOUBLE
    ),
    "amounts": LEDGER_SCHEMA,
    "appraisals": _build_schema(
        row_id=BIGINT, **_APPRAISAL_FEATURE_TYPES, target=DOUBLE
    ),
}
