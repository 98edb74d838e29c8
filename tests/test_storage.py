"""Test that bundles, versioned stores and keyed tables lose no data on reruns or failed writes."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from staycourse.columns import FEATURES
from staycourse.model import NODE_LIMIT_CONF, Bundle
from staycourse.plans import preparation, roster, roster_sql
from staycourse.plans.bundles import save_and_load_bundle
from staycourse.sources import bundle as bundles
from staycourse.sources.bundle import (
    BundleError,
    load_bundle,
    load_model,
    save_bundle,
    to_model,
)
from staycourse.sources.keyed_table import KeyedTable
from staycourse.sources.outputs import VersionedStore
from staycourse.storage import (
    LOCAL_DIR_ENV_VAR,
    releasing_stored,
    get_shared_dir,
    materialize,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return load_bundle(spark, small_dir)


def test_model_round_trips_and_latest_version_is_loaded(spark, bundle, tmp_path):
    model = to_model(bundle)
    save_bundle(bundles.to_bundle(spark, model), str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.features, loaded.intercepts) == (model.features, model.intercepts)
    assert np.array_equal(np.concatenate(loaded.trees), np.concatenate(model.trees))

    save_bundle(bundle.up_to_round(7), str(tmp_path))
    assert load_model(spark, str(tmp_path)).rounds == 7


def test_missing_options_and_defaults_load_as_empty(spark, bundle, tmp_path):
    minimal_features_df = bundle.features.select(
        "feature", "feature_no", "trained_name"
    )
    save_bundle(replace(bundle, features=minimal_features_df), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert model.feature_names == FEATURES
    for feature in model.features:
        assert (feature.is_categorical, feature.options, feature.default_value) == (
            False,
            (),
            None,
        )


@pytest.mark.parametrize(
    "emptied, complaint",
    [
        (["features"], "feature order"),
        (["classes"], "class names"),
        (["splits", "leaves"], "its trees"),
        (["leaves"], "a child"),
    ],
)
def test_rejects_bundle_with_empty_required_table(bundle, emptied, complaint):
    with pytest.raises(BundleError, match=complaint):
        to_model(
            replace(
                bundle, **{part: getattr(bundle, part).limit(0) for part in emptied}
            )
        )


def test_load_bundle_rejects_empty_directory(spark, tmp_path):
    with pytest.raises(BundleError, match="splits, leaves, features, classes"):
        load_bundle(spark, str(tmp_path))


def test_rejects_model_too_large_to_broadcast(spark, small_dir):
    session = spark.newSession()
    session.conf.set(NODE_LIMIT_CONF, 100)
    with pytest.raises(BundleError, match="at most"):
        load_model(session, small_dir)


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    save_and_load_bundle(spark, small_dir, output_dir=output_dir)
    return output_dir


@pytest.mark.parametrize(
    "emptied, dropped",
    [
        (["classes"], None),
        (["splits", "leaves"], None),
        *(
            ([], name)
            for name in ("class_name", "feature_no", "leaf_value", "threshold")
        ),
    ],
)
def test_invalid_bundle_is_rejected_without_replacing_published_bundle(
    spark, small_dir, tmp_path, published, emptied, dropped
):
    for part in bundles.SCHEMAS:
        table = pq.read_table(f"{small_dir}/model_{part}.parquet")
        table = table.select([name for name in table.column_names if name != dropped])
        pq.write_table(
            table[:0] if part in emptied else table, tmp_path / f"model_{part}.parquet"
        )
    with pytest.raises(BundleError):
        save_and_load_bundle(spark, str(tmp_path), output_dir=published)

    parts = (
        spark.read.parquet(f"{tmp_path}/model_{part}.parquet")
        for part in bundles.SCHEMAS
    )
    with pytest.raises(BundleError):
        save_bundle(Bundle(*parts), f"{published}/bundle")
    assert load_model(spark, f"{published}/bundle").rounds == 300


def test_model_with_zero_rounds_can_be_saved(spark, bundle, tmp_path):
    save_bundle(
        bundles.to_bundle(spark, to_model(bundle).up_to_round(0)), str(tmp_path)
    )
    model = load_model(spark, str(tmp_path))
    assert (model.rounds, model.base_values) == (0, list(model.intercepts))


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.publish(0) as committed_path:
        Path(committed_path).mkdir()
    with pytest.raises(InterruptedError), store.publish(1) as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise InterruptedError
    assert (
        VersionedStore(spark, str(tmp_path)).paths == store.paths == {0: committed_path}
    )


def test_keyed_table_ignores_stale_duplicate_and_failed_upserts(
    spark, tmp_path, monkeypatch
):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key int, day int, value string")

    def open_table():
        return KeyedTable(spark, str(tmp_path), make_batch().schema, ["key"], ["day"])

    monkeypatch.setattr("staycourse.sources.keyed_table.SNAPSHOT_INTERVAL", 2)
    assert collect_sorted_rows(open_table().read()) == []
    open_table().upsert(make_batch((1, 5, "new"), (2, 1, "old"), (3, 1, "only")))
    open_table().upsert(make_batch((1, 2, "late"), (2, 3, "new")))
    with pytest.raises(PySparkException, match="lost"):
        open_table().upsert(
            make_batch((1, 9, "")).selectExpr(
                "key", "day", "string(raise_error('lost')) value"
            )
        )
    open_table().upsert(make_batch((1, 2, "late")))
    open_table().upsert(make_batch((2, 3, "new")))
    assert collect_sorted_rows(open_table().read()) == [
        (1, 5, "new"),
        (2, 3, "new"),
        (3, 1, "only"),
    ]


def test_upsert_latest_risk_is_idempotent(spark, odd_dir, tmp_path):
    roster.upsert_latest_risk(spark, odd_dir, output_dir=str(tmp_path))
    rerun_df = roster.upsert_latest_risk(spark, odd_dir, output_dir=str(tmp_path))
    assert_same_rows(rerun_df, run_sql(odd_dir, roster_sql.LATEST_RISKS))
    quarantine_df = spark.read.parquet(
        VersionedStore(spark, f"{tmp_path}/quarantine").latest
    )
    assert {row.reason for row in quarantine_df.collect()} == {
        "missing_flag",
        "missing_student",
    }


def test_job_does_not_overwrite_existing_outputs(spark, odd_dir, tmp_path):
    valid_df = preparation.engineer_features(spark, odd_dir, output_dir=str(tmp_path))
    assert (
        valid_df.count() + spark.read.parquet(f"{tmp_path}/quarantine").count() == 303
    )
    with pytest.raises(AnalysisException, match="already exists"):
        preparation.engineer_features(spark, odd_dir, output_dir=str(tmp_path))


def test_cluster_session_requires_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_local_session_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    session = Mock(conf={"spark.sql.warehouse.dir": "file:/warehouse"})
    session.sparkContext.master, session.sparkContext.getCheckpointDir.return_value = (
        "local[2]",
        None,
    )
    monkeypatch.setenv(LOCAL_DIR_ENV_VAR, "/named")
    assert get_shared_dir(session) == "/named"
    monkeypatch.delenv(LOCAL_DIR_ENV_VAR)
    assert get_shared_dir(session) == "file:/warehouse/checkpoints"


def test_releasing_stored_deletes_only_scoped_tables_even_on_error(spark):
    def materialize_file():
        return Path(
            materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    existing_file = materialize_file()
    with pytest.raises(InterruptedError), releasing_stored(spark):
        scoped_file = materialize_file()
        assert scoped_file.exists()
        raise InterruptedError
    assert [
        file.exists() for file in (existing_file, scoped_file, materialize_file())
    ] == [True, False, True]
