"""Strict parsing and validation of comma-separated records.

Every comma is a field delimiter, and nothing is trimmed or unquoted. Spark's CSV reader is too
permissive for this: it parses ``12d`` and full-width digits as numbers, and does not validate
columns that a query prunes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructType

# Regex fragments for numbers. Possessive quantifiers (the trailing +) prevent backtracking.
SIGN, DIGITS = "[+-]?+", "[0-9]++"
EXPONENT = f"(?:[eE]{SIGN}{DIGITS})?+"

# Record delimiters in a mixed folder. Other whitespace characters are not delimiters.
RECORD_SEPARATORS = " \t\r\n\f"


def is_floating(data_type: DataType) -> bool:
    """Return whether this is a floating-point type, whose values can be NaN or infinite."""
    return isinstance(data_type, (DoubleType, FloatType))


@dataclass(frozen=True)
class RecordFormat:
    """Syntax rules for the fields of a record. Any field after the key may be empty."""

    key_required: bool
    amount_pattern: str

    def field_pattern(self, data_type: DataType) -> str:
        """Return the regex for a non-empty field. Non-numeric types are checked by Spark's cast."""
        if isinstance(data_type, IntegralType):
            return SIGN + DIGITS
        return self.amount_pattern if is_floating(data_type) else "[^,]++"

    def record_pattern(self, schema: StructType) -> str:
        """Return a single regex that validates a record's field count and each field's syntax."""
        key_pattern, *value_patterns = (
            f"(?:{self.field_pattern(field.dataType)})" for field in schema
        )
        patterns = [
            key_pattern if self.key_required else f"{key_pattern}?+",
            *(f"{p}?+" for p in value_patterns),
        ]
        return rf"\A{','.join(patterns)}\z"


# Mixed folders use a strict format, since invalid records can be quarantined.
MIXED_FOLDER_FORMAT = RecordFormat(
    True, f"{SIGN}{DIGITS}(?:[.]{DIGITS})?+{EXPONENT}|NaN"
)

# In a single-table file one bad record fails the job, so this format also accepts common output
# from export tools: rows without a key, and amounts such as .5, 5. and nan.
TABLE_FILE_FORMAT = RecordFormat(
    False, f"{SIGN}(?:{DIGITS}[.]?+[0-9]*+|[.]{DIGITS}){EXPONENT}|(?i:nan)"
)


def split_records(line: Column) -> Column:
    """Split a mixed-folder line into an array of records; an empty line gives one empty string."""
    # Fast path: nearly every line is a single record, which is much cheaper to detect without regex.
    has_separator = reduce(or_, map(line.contains, RECORD_SEPARATORS))
    records = F.regexp_extract_all(line, F.lit(f"[^{RECORD_SEPARATORS}]++"), 0)
    return F.when(has_separator, records).otherwise(F.array(line))


def field_value_sql(raw_expr: str, data_type: DataType) -> str:
    """Build SQL that casts a raw field to ``data_type``; null if it is empty or the cast fails."""
    return f"CASE WHEN {raw_expr} != '' THEN try_cast({raw_expr} AS {data_type.simpleString()}) END"


def field_in_range_sql(raw_expr: str, value_expr: str, data_type: DataType) -> str:
    """Build a SQL predicate that checks a well-formed field is empty or within its type's range."""
    if is_floating(data_type):
        return f"NOT abs({value_expr}) <=> double('Infinity')"
    return f"({value_expr} IS NOT NULL OR {raw_expr} = '')"


def build_layout_map(schemas: Mapping[str, StructType]) -> Column:
    """Build a map from each source to its layout: the ``name`` and ``type`` of each field."""

    def build_layout_sql(schema: StructType) -> str:
        fields = (
            f"('{f.name}' AS name, '{f.dataType.simpleString()}' AS type)"
            for f in schema
        )
        return f"array({', '.join(fields)})"

    entries = (
        f"'{source}', {build_layout_sql(schema)}" for source, schema in schemas.items()
    )
    return F.expr(f"map({', '.join(entries)})")


def first_invalid_field(
    fields_expr: str,
    layout_expr: str,
    schemas: Mapping[str, StructType],
    record_format: RecordFormat,
) -> Column:
    """Return the 1-based index of the first field that is invalid for the layout, or 0 if none."""
    when_clauses = []
    for data_type in dict.fromkeys(
        f.dataType for schema in schemas.values() for f in schema
    ):
        syntax_check = (
            rf"text RLIKE r'\A(?:{record_format.field_pattern(data_type)})?\z'"
        )
        range_check = field_in_range_sql(
            "text", field_value_sql("text", data_type), data_type
        )
        when_clauses.append(
            f"WHEN '{data_type.simpleString()}' THEN {syntax_check} AND {range_check}"
        )
    valid_flags = f"zip_with({fields_expr}, {layout_expr}, (text, field) -> CASE field.type {' '.join(when_clauses)} END)"
    return F.expr(f"int(array_position({valid_flags}, false))")
