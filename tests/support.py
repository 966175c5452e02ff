"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.plans.statements import load_statement


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: list[dict], schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_column_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows]


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = conn.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run the named query's reference SQL in DuckDB and return the expected rows."""
    return run_duckdb_query(data_dir, load_statement(query_name))


def _sort_key(value) -> str:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return "|".join(map(_sort_key, value))
    return f"{round(value, 6) + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def compute_roc_auc(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows and columns match, ignoring row order and floating-point rounding error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n got    {actual_row}\n wanted {expected_row}"


def roc_area(scores: list[float], labels: list[int]) -> float:
    """Compute exact ROC AUC by comparing every fraud score with every legitimate score."""
    fraud_scores = [score for score, label in zip(scores, labels) if label == 1]
    legit_scores = [score for score, label in zip(scores, labels) if label == 0]
    u_statistic = sum(
        (fraud > legit) + (fraud == legit) / 2
        for fraud in fraud_scores
        for legit in legit_scores
    )
    return (
        u_statistic / (len(fraud_scores) * len(legit_scores))
        if fraud_scores and legit_scores
        else 0.0
    )


def average_precision(scores: list[float], labels: list[int]) -> float:
    """Compute exact average precision, using each fraud row's score as a threshold."""
    pairs = list(zip(scores, labels))
    precisions = []
    for threshold in (score for score, label in pairs if label == 1):
        flagged_labels = [label for score, label in pairs if score >= threshold]
        precisions.append(sum(flagged_labels) / len(flagged_labels))
    return sum(precisions) / len(precisions) if precisions else 0.0


def compute_confusion_matrix(
    predictions: list[int], labels: list[int]
) -> dict[str, int]:
    """Count true positives, false positives, true negatives and false negatives."""
    pairs = list(zip(predictions, labels))
    cases = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    return {name: pairs.count(case) for name, case in cases.items()}


def is_quantile(value, values: list, quantile: float, tolerance: float) -> bool:
    """Return whether ``value`` is in ``values`` and ranks within ``tolerance`` of ``quantile``."""
    min_rank = sum(other < value for other in values) / len(values)
    max_rank = sum(other <= value for other in values) / len(values)
    return (
        value in values
        and min_rank <= quantile + tolerance
        and max_rank >= quantile - tolerance
    )
