"""Schemas of the credit tables and the column groups used by the jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, BOOLEAN = StringType(), BooleanType()

KEY = "userid"
SECONDS_PER_DAY = 86_400
SECONDS_PER_MONTH = 30 * SECONDS_PER_DAY


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate schemas and named columns. A duplicate name keeps its first position."""
    column_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Schemas of the headerless input files, in file order and with the source's original spelling.
# Timestamps are seconds since an undisclosed epoch; 0 or less means unknown.
USER_INFO = build_schema(
    userid=LONG, sex=INT, occupation=INT, education=INT, marriage=INT, household=INT
)
BILL_DETAIL = build_schema(
    userid=LONG,
    tm_encode_3=LONG,
    bank_id=INT,
    prior_account=DOUBLE,
    prior_repay=DOUBLE,
    credit_limit=DOUBLE,
    account_balance=DOUBLE,
    minimun_repay=DOUBLE,
    consume_count=INT,
    account=DOUBLE,
    adjust_account=DOUBLE,
    circulated_interest=DOUBLE,
    avaliable_balance=DOUBLE,
    cash_limit=DOUBLE,
    repay_state=INT,
)
BROWSE_HISTORY = build_schema(
    userid=LONG, tm_encode_2=LONG, browse_data=INT, browse_tag=INT
)
LOAN_TIME = build_schema(userid=LONG, loan_time=LONG)
BANK_DETAIL = build_schema(
    userid=LONG, tm_encode=LONG, trade_type=INT, trade_amount=DOUBLE, salary_tag=INT
)
OVERDUE = build_schema(userid=LONG, label=INT)

FILE_SCHEMAS = {
    "user_info": USER_INFO,
    "bill_detail": BILL_DETAIL,
    "browse_history": BROWSE_HISTORY,
    "loan_time": LOAN_TIME,
    "bank_detail": BANK_DETAIL,
    "overdue": OVERDUE,
}

# An applicant is any user with a row in at least one of these tables.
APPLICANT_TABLES = ("user_info", "bill_detail", "browse_history", "loan_time")

# The event time column of each log table.
LOG_TIME_COLUMNS = {
    "browse_history": "tm_encode_2",
    "bill_detail": "tm_encode_3",
    "bank_detail": "tm_encode",
}

# Codes used in bank_detail.trade_type.
TRADE_TYPES = {"income": 0, "outcome": 1}

PROFILE_COLUMNS = tuple(USER_INFO.names[1:])
BILL_COLUMNS = tuple(BILL_DETAIL.names[1:])
BILL_TIME = BILL_COLUMNS[0]
BILL_VALUES = BILL_COLUMNS[1:]
BILL_AMOUNTS = tuple(
    name for name in BILL_VALUES if name not in ("bank_id", "repay_state")
)
BROWSE_VALUES = ("browse_data", "browse_tag")
TIME_COLUMNS = (BILL_TIME, "loan_time")
CATEGORY_COLUMNS = (*PROFILE_COLUMNS, "repay_state")

# One row per applicant, in the column order of the wide file.
BROWSE_TOTALS = build_schema(userid=LONG, browse_data=LONG, browse_tag=LONG)
WIDE_TABLE = build_schema(BILL_DETAIL, BROWSE_TOTALS, USER_INFO, LOAN_TIME)
USER_SUMMARIES = build_schema(
    BILL_DETAIL, BROWSE_TOTALS, profile_records=LONG, loan_records=LONG
)

# Nodes of a tree ensemble. Each tree's root is node 1, and node n has children 2n and 2n + 1.
TREE_NODES = build_schema(
    tree_no=INT,
    node_no=INT,
    is_leaf=BOOLEAN,
    feature=TEXT,
    threshold=DOUBLE,
    missing_left=BOOLEAN,
    leaf_value=DOUBLE,
)
