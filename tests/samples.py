"""Sample data and helpers for the tests. All applicants, amounts and models are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.models.trees import make_leaf_row, make_split_row
from creditloom.plans.features import DEFAULT_FEATURE_OPTIONS
from creditloom.schemas import DOUBLE, KEY, LONG, SECONDS_PER_DAY, TREE_NODES
from creditloom.sources.tables import STORED_SCHEMAS

# User 1's column maxima come from different bills. User 2 has negative amounts, an unknown bill
# time and no browsing history. Users 10 and 11 have no bills. User 12 has no profile and has a
# bill dated after the loan.
FIVE_USER_FILES = {
    "user_info_train.txt": "1,1,2,3,1,2\n2,2,2,4,1,1\n10,1,3,3,2,2\n",
    "user_info_test.txt": "11,0,4,3,1,2\n",
    "bill_detail_train.txt": (
        "1,100,7,10.0,5.0,50.0,20.0,2.0,3,15.0,-1.0,0.5,30.0,25.0,0\n"
        "1,200,4,8.0,9.0,60.0,10.0,1.0,1,18.0,-2.0,0.0,40.0,20.0,1\n"
        "2,0,3,-5.0,0.0,10.0,-3.0,0.0,0,4.0,0.0,0.0,-7.0,5.0,0\n"
    ),
    "bill_detail_test.txt": "12,400,1,1.0,1.0,1.0,1.0,1.0,1,1.0,1.0,1.0,1.0,1.0,0\n",
    "browse_history_train.txt": "1,90,100,1\n1,95,50,4\n10,80,7,2\n",
    "browse_history_test.txt": "11,70,3,3\n",
    "loan_time_train.txt": "1,300\n2,250\n10,500\n",
    "loan_time_test.txt": "11,600\n12,350\n",
    "bank_detail_train.txt": "1,10,0,100.0,1\n1,20,0,50.0,0\n1,40,1,30.0,0\n2,5,1,8.0,0\n",
    "bank_detail_test.txt": "",
    "overdue_train.txt": "10,0\n2,1\n1,0\n",
}
FIVE_USER_WIDE_LINES = [
    "1,200,7,10.0,9.0,60.0,20.0,2.0,3,18.0,0.0,0.5,40.0,25.0,1,150,5,1,2,3,1,2,300",
    "10,,0,0.0,0.0,0.0,0.0,0.0,0,0.0,0.0,0.0,0.0,0.0,0,7,2,1,3,3,2,2,500",
    "11,,0,0.0,0.0,0.0,0.0,0.0,0,0.0,0.0,0.0,0.0,0.0,0,3,3,0,4,3,1,2,600",
    "12,400,1,1.0,1.0,1.0,1.0,1.0,1,1.0,1.0,1.0,1.0,1.0,0,0,0,0,0,0,0,0,350",
    "2,,3,0.0,0.0,10.0,0.0,0.0,0,4.0,0.0,0.0,0.0,5.0,0,0,0,2,2,4,1,1,250",
]

LONG_ID = 700_000_000_000_000_001
TRAINING_FEATURES = [
    "gappy",
    "huge",
    "noise",
    "signal",
    "steps",
    "code#0",
    "code#1",
    "code#2",
]


def write_files(folder: Path, files: Mapping[str, str]) -> Path:
    """Write text files exactly as given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return folder


def write_split_files(folder: Path, files: Mapping[str, str]) -> Path:
    """Write each text file to the ``train`` or ``test`` folder based on its filename suffix."""
    for split in ("train", "test"):
        split_files = {
            name: text for name, text in files.items() if name.endswith(f"_{split}.txt")
        }
        write_files(folder / split, split_files)
    return folder


def read_lines(folder: Path) -> list[str]:
    """Read all lines from the part files in ``folder``, in filename order."""
    part_files = sorted(folder.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def make_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema_spec: str
) -> DataFrame:
    """Create a DataFrame from rows; ``schema_spec`` is a DDL string or a stored table name."""
    schema = (
        STORED_SCHEMAS[schema_spec]
        if schema_spec in STORED_SCHEMAS
        else StructType.fromDDL(schema_spec)
    )
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def tables(
    spark: SparkSession, **rows_by_table: Iterable[tuple | dict]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each stored table, empty unless rows are provided."""
    return {
        name: make_df(spark, rows_by_table.get(name, []), name)
        for name in STORED_SCHEMAS
    }


def write_tables(folder: Path, **rows_by_table: Iterable[tuple | dict]) -> str:
    """Write all stored tables as Parquet; rows default to the train split and delivery 1."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in STORED_SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = make_arrow_table(
            [{"split": "train", "delivery": 1} | row for row in records], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def training_rows(size: int = 600, seed: int = 3) -> pd.DataFrame:
    """Generate labelled rows with ties, outliers, a categorical feature and informative nulls."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            KEY: np.arange(size) + LONG_ID,
            "signal": rng.normal(size=size),
            "noise": rng.normal(size=size),
            "steps": rng.integers(-2, 3, size).astype(float),
            "gappy": np.where(
                rng.random(size) < 0.3, np.nan, rng.exponential(size=size)
            ),
            "huge": 5.2e9 + rng.integers(0, 10**6, size) * (rng.random(size) < 0.6),
            "code": rng.integers(0, 3, size),
        }
    )
    log_odds = 1.5 * pdf.signal + 2 * pdf.gappy.isna() + (pdf.code == 2) - 2
    return pdf.assign(
        label=(rng.random(size) < 1 / (1 + np.exp(-log_odds))).astype("int32")
    )


def pandas_to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def write_dirty_tables(folder: Path) -> str:
    """Write all stored tables with nulls, NaNs, duplicates, skewed keys and out-of-range values."""
    rng = np.random.default_rng(7)
    user_ids = np.concatenate([np.arange(-2, 230), LONG_ID + np.arange(30)])
    row_counts = {
        "user_info": 330,
        "loan_time": 330,
        "overdue": 400,
        "bill_detail": 900,
        "browse_history": 1500,
        "bank_detail": 500,
    }
    for name, size in row_counts.items():
        schema = STORED_SCHEMAS[name]
        columns = {}
        for field in schema:
            if field.name == KEY:
                values = np.where(
                    rng.random(size) < 1 / 3, 7, rng.choice(user_ids, size)
                )
            elif field.name == "split":
                values = rng.choice(["train", "test"], size, p=[0.9, 0.1])
            elif field.name == "label":
                values = rng.choice([0, 1, 2, -1], size, p=[0.65, 0.25, 0.05, 0.05])
            elif field.name == "browse_data":
                values = rng.choice(
                    [1, 50, 240, 2**31 - 1], size, p=[0.4, 0.3, 0.25, 0.05]
                )
            elif field.dataType == DOUBLE:
                edge_values = rng.choice([np.nan, -0.0, 0.0, 2.5e7], size)
                typical_values = rng.normal(5, 40, size).round(1)
                values = np.where(rng.random(size) < 0.2, edge_values, typical_values)
            elif field.dataType == LONG:
                values = rng.integers(-10, 120, size) * SECONDS_PER_DAY
            else:
                values = rng.integers(-1, 4, size)
            null_mask = rng.random(size) < (
                0 if field.name in ("split", "delivery") else 0.08
            )
            columns[field.name] = pa.array(values, mask=null_mask)
        table = pa.table(columns).cast(to_arrow_schema(schema))
        pq.write_table(
            pa.concat_tables([table, table[:40]]), folder / f"{name}.parquet"
        )
    pq.write_table(
        make_arrow_table(make_random_trees(rng), TREE_NODES),
        folder / "tree_nodes.parquet",
    )
    return str(folder)


def make_random_trees(rng: np.random.Generator) -> list[tuple]:
    """Generate unbalanced trees with non-contiguous IDs, a single-leaf tree and an unseen category."""
    features = [
        *DEFAULT_FEATURE_OPTIONS.numeric,
        "sex#1",
        "repay_state#-1",
        "household#9",
    ]
    nodes = [make_leaf_row(2, 1, 0.25)]
    for tree_no in range(3, 30, 3):
        stack = [1]
        while stack:
            node_no = stack.pop()
            if node_no >= 32 or (node_no > 1 and rng.random() < 0.3):
                nodes.append(
                    make_leaf_row(tree_no, node_no, int(rng.integers(-99, 99)) / 256)
                )
                continue
            feature = str(rng.choice(features))
            threshold = (
                0.5 if "#" in feature else float(rng.choice([0, 2, 50, 60 * 86_400]))
            )
            nodes.append(
                make_split_row(tree_no, node_no, feature, threshold, rng.random() < 0.5)
            )
            stack += [2 * node_no, 2 * node_no + 1]
    return nodes
