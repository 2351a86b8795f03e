"""Helpers for computing expected results without Spark, comparing results, and injecting job failures."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fitloom.catalog import get_equivalent_sql
from fitloom.sources.files import SharedPath


def write_tables(data_dir, **tables) -> str:
    """Write Arrow tables as Parquet input files for a job and return their directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def read_frame(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_job_sql(job, data_dir: str) -> pd.DataFrame:
    """Run the job's equivalent SQL in DuckDB and return the result."""
    result = connect_duckdb(data_dir).sql(get_equivalent_sql(job))
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def filter_complete_rows(pdf: pd.DataFrame, feature_set) -> pd.DataFrame:
    """Return rows whose features and label are finite, with numeric flags and an integer ``label`` column."""
    pdf = pdf.assign(
        **{flag: pdf[flag].map({"Yes": 1.0, "No": 0.0}) for flag in feature_set.flags}
    )
    pdf = pdf[
        np.isfinite(pdf[[*feature_set.features, feature_set.label]].astype(float)).all(
            axis=1
        )
    ]
    return pdf.assign(label=pdf[feature_set.label].astype(int))


def filter_complete_points(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[
        [
            coords is not None and len(coords) == 4 and np.isfinite(coords).all()
            for coords in pdf.coords
        ]
    ]


def read_complete_ratings(data_dir: str) -> pd.DataFrame:
    ratings = (
        pq.read_table(f"{data_dir}/ratings.parquet")
        .drop_null()
        .to_pandas()
        .drop_duplicates()
    )
    return ratings[np.isfinite(ratings.rating)]


def read_requests_with_pools(data_dir: str) -> list[tuple]:
    """Return each request's id, user id and candidate pool: the profiles whose latest gender matches the request."""
    records = (
        pq.read_table(f"{data_dir}/profiles.parquet").sort_by("record_id").to_pylist()
    )
    genders = {record["profile_id"]: record["gender"] for record in records}
    return [
        (
            request_id,
            user_id,
            {
                member
                for member, gender in genders.items()
                if gender is not None and gender == target_gender
            },
        )
        for request_id, user_id, target_gender in connect_duckdb(data_dir)
        .sql("FROM seekers")
        .fetchall()
    ]


def route_rows_to_nodes(pdf: pd.DataFrame, nodes) -> dict[int, pd.DataFrame]:
    """Route rows through a decision tree and return the rows at each node, keyed by node id."""
    rows_by_node = {1: pdf}
    for node in sorted(nodes, key=lambda node: node.node_id):
        if node.feature is not None:
            subset = rows_by_node[node.node_id]
            left_mask = subset[node.feature] <= node.threshold
            rows_by_node[2 * node.node_id], rows_by_node[2 * node.node_id + 1] = (
                subset[left_mask],
                subset[~left_mask],
            )
    assert set(rows_by_node) == {node.node_id for node in nodes}
    return rows_by_node


def gini_gain(rows_by_node: dict[int, pd.DataFrame]) -> float:
    """Return the decrease in Gini impurity from the root split."""
    root, left, right = (
        len(rows_by_node[i])
        * (1 - (rows_by_node[i].label.value_counts(normalize=True) ** 2).sum())
        for i in (1, 2, 3)
    )
    return (root - left - right) / len(rows_by_node[1])


def squared_distances(points, centers) -> np.ndarray:
    return np.square(np.array(points)[:, None] - np.array(centers)).sum(axis=2)


def factor_vectors(factors_df) -> list[dict[int, np.ndarray]]:
    """Collect the user and profile factor vectors into two dicts keyed by member id."""
    factor_rows = factors_df.collect()
    sides = ("user", "profile")
    return [
        {
            row.member_id: np.array(row.factors)
            for row in factor_rows
            if row.side == side
        }
        for side in sides
    ]


def count_ratings_per_member(ratings: pd.DataFrame) -> list[tuple]:
    """Return (side, member id, rating count) for every user and profile."""
    return [
        (side, *count)
        for side in ("user", "profile")
        for count in ratings[f"{side}_id"].value_counts().items()
    ]


def solve_ridge(
    ratings: pd.DataFrame,
    profile_factors: dict[int, np.ndarray],
    reg_param: float = 0.1,
) -> np.ndarray:
    """Solve the ridge regression for one user's factor vector as an augmented least-squares problem."""
    design_matrix = np.stack(
        [profile_factors[profile_id] for profile_id in ratings.profile_id]
    )
    reg_matrix = np.sqrt(reg_param * len(ratings)) * np.eye(design_matrix.shape[1])
    return np.linalg.lstsq(
        np.vstack([design_matrix, reg_matrix]),
        [*ratings.rating, *[0] * len(reg_matrix)],
    )[0]


def top_ten(scores: dict[int, float]) -> list[tuple]:
    """Return (rank, id, score) for the ten highest scores, breaking ties by lowest id."""
    top_ids = sorted(scores, key=lambda member_id: (-scores[member_id], member_id))[:10]
    return [
        (rank, member_id, scores[member_id])
        for rank, member_id in enumerate(top_ids, 1)
    ]


def rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_order)


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual, expected = sorted(map(tuple, actual), key=_order), sorted(
        map(tuple, expected), key=_order
    )
    assert [pair for pair in zip(actual, expected) if not _values_match(*pair)][
        :3
    ] == []
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, job, data_dir: str):
    """Assert that ``result_df`` has the same column names, types and rows as the job's equivalent SQL."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(get_equivalent_sql(job))
    type_mapping = {
        "INTEGER": "int",
        "VARCHAR": "string",
        "TIMESTAMP": "timestamp_ntz",
        "DOUBLE[]": "array<double>",
    }
    spark_types = [
        type_mapping.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, spark_types))
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_binomial(count: int, trials: int, probability: float):
    """Assert that ``count`` is within five standard deviations of the binomial mean."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def running_ahead(step, cases):
    """Run ``step`` for each case in a thread pool, as small jobs mostly wait, and yield the futures keyed by case."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(step, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_at(output: str, version: int = 1):
    """Inject a failure between writing and committing ``version`` of ``output``, and assert that the job raises it."""
    original_create_text = SharedPath.create_text

    def create_or_fail(path, text):
        if re.search(f"/{output}(/parts)?/v{version:08d}/", str(path)):
            raise RuntimeError("simulated stop")
        original_create_text(path, text)

    with patch.object(SharedPath, "create_text", create_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def _order(value):
    if isinstance(value, (tuple, list)):
        return 3, [_order(element) for element in value]
    if value is None or value != value:
        return int(value is not None), 0
    return 2, float(f"{value:.6e}") if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
