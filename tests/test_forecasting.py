"""Test scoring with registered models, using a registry small enough to verify by hand."""

import json
import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peakcast.models.trees import Batch, Node, leaf_positions
from peakcast.plans.forecasting import score_latest, score_requests
from peakcast.queries import forecasts, forecasts_sql
from peakcast.spec import FEATURES
from tests.support import (
    assert_same_rows,
    feature_row,
    minute,
    run_sql,
    collect_sorted,
    write_tables,
)

STUMP = [
    Node("xrsb_flux", 2.0, 1, 2, 3),
    Node(leaf=math.log(0.9999)),
    Node(leaf=0.0),
    Node(leaf=math.log(0.123)),
]
STORED_FEATURE_ROWS = [
    feature_row(1, minute(1440 * day), 2.0, label=20.0 + day) for day in range(10)
]


def version(model_version: int, aliases: list[str], base_score: float = 10.0) -> tuple:
    return (
        model_version,
        "model",
        aliases,
        minute(model_version),
        None,
        None,
        None,
        1.5,
        base_score,
    )


@st.composite
def trees(draw):
    num_nodes = draw(st.sampled_from([1, 2, 9, 300]))
    split_positions = range(max(0, num_nodes - 12), num_nodes - 1)
    nodes = [Node(leaf=0.0)] * num_nodes
    for position in {0, *split_positions} - {num_nodes - 1}:
        child_positions = st.integers(max(position + 1, num_nodes - 12), num_nodes - 1)
        if position == 0 or draw(st.booleans()):
            branches = (
                draw(child_positions),
                draw(child_positions),
                draw(child_positions),
            )
            nodes[position] = Node(
                draw(st.sampled_from("ab")), draw(st.integers(0, 2)), *branches
            )
    return nodes


@given(trees())
@settings(deadline=None, database=None)
def test_batch_traversal_matches_row_by_row_traversal(tree):
    values = [None, math.nan, -math.inf, 0.0, 1.0, 1.5, 2.0, math.inf]
    rows = [{"a": a, "b": b} for a in values for b in values]

    def find_leaf(row, position=0):
        node = tree[position]
        if node.feature is None:
            return position
        value = row[node.feature]
        if value is None or math.isnan(value):
            return find_leaf(row, node.if_missing)
        return find_leaf(
            row, node.if_less if value < node.threshold else node.if_not_less
        )

    batch = Batch.of(
        len(rows), {name: pa.array([row[name] for row in rows]) for name in "ab"}
    )
    assert leaf_positions(tree, batch).tolist() == [find_leaf(row) for row in rows]


def test_alert_triggers_exactly_at_m_class_threshold(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        model_registry=[
            version(1, ["production"], 99.0),
            version(2, ["production"]),
            version(3, ["Production"], 99.0),
        ],
        model_trees=[(0, 2, 0, STUMP)],
        online_features=[
            feature_row(n, minute(0), flux, None)
            for n, flux in enumerate([1.0, 2.0, None, math.nan])
        ],
    )
    alerts = collect_sorted(forecasts.format_alerts(spark, data_dir))
    assert [row[1] for row in alerts] == [
        "1.00e-05",
        "1.00e-05",
        "1.23e-06",
        "1.23e-06",
    ]
    assert [row[2] for row in alerts] == ["Nominal", "HIGH RISK", "Nominal", "Nominal"]
    assert {row[3] for row in alerts} == {
        "Served by Model Version: v2 | Run ID: Unknown"
    }


@pytest.mark.parametrize(
    "name",
    [
        "score_latest",
        "alert_backtest",
        "staged_loss_curve",
        "score_champion",
        "compare_model_versions",
        "resolve_model",
    ],
)
def test_queries_match_sql_with_many_versions_and_no_production_model(
    spark, tmp_path, name
):
    data_dir = write_tables(
        tmp_path,
        model_registry=[
            version(model_version, ["latest", None], 1.0 + model_version)
            for model_version in range(20)
        ],
        model_trees=[(0, 2, 0, STUMP)],
        stored_features=STORED_FEATURE_ROWS,
        online_features=STORED_FEATURE_ROWS[:1],
    )
    assert_same_rows(
        getattr(forecasts, name)(spark, data_dir),
        run_sql(getattr(forecasts_sql, name.upper()), data_dir),
    )


def test_scoring_deduplicates_requests_and_quarantines_malformed_ones(spark, tmp_path):
    body = json.dumps(dict.fromkeys(FEATURES, 2e-6) | {FEATURES[-1]: 3})
    # Request 2 has a synthetic body that is deliberately truncated.
    requests = [(1, None, minute(0), body)] * 2 + [(2, None, minute(0), body[:20])]
    registry = {
        "model_registry": [version(1, ["production"])],
        "model_trees": [(0, 1, 0, STUMP)],
    }
    data_dir = write_tables(tmp_path / "tables", forecast_requests=requests, **registry)
    responses_df = score_requests(
        spark, f"{data_dir}/forecast_requests.parquet", data_dir, f"{tmp_path}/out"
    )
    assert collect_sorted(responses_df) == [(1, 1e-5, True, 1, None)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted(quarantined_df.select("request_id", "bad_fields")) == [
        (2, list(FEATURES))
    ]


def test_scoring_raises_when_registry_path_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="registry"):
        score_latest(spark, str(tmp_path), f"{tmp_path}/absent")
