"""Test that the models learn synthetic labeling rules from a small dataset with many edge cases."""

import pytest

from curbside.models import queries, sql
from curbside.models.features import DURATION_COLUMN, DURATION_FEATURES, RATE_FEATURES
from curbside.plans.queries import modelling_job, saved_rate_model_scoring
from curbside.quality.sql import FAILED_RULE
from curbside.schema import TRIP_KEY
from tests import samples
from tests.comparing import assert_same_rows, run_sql

RATE_BY_DESTINATION = {-73.95: 1, -73.78: 2, -74.17: 5}


def planted(record: dict) -> dict:
    """Return the record with rate code derived from destination and duration from distance, where possible."""
    miles = record["trip_distance"]
    return record | {
        "rate_code": RATE_BY_DESTINATION.get(
            record["dropoff_longitude"], record["rate_code"]
        ),
        DURATION_COLUMN: (
            int(120 * miles) if miles and miles > 0 else record[DURATION_COLUMN]
        ),
    }


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    tables = samples.make_edge_case_tables()
    trips, feed = (list(map(planted, tables[name])) for name in ("trips", "trip_feed"))
    csv_lines = [samples.HEADER, *(samples.make_csv_line(**record) for record in trips)]
    line_rows = [
        {"file_name": "all.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines, start=1)
    ]
    output_dir = tmp_path_factory.mktemp("planted")
    return samples.write_tables(
        output_dir, {"trips": trips, "trip_feed": feed, "trip_csv_lines": line_rows}
    )


def held_out_rows(predictions_df, tables_dir):
    """Assert that the predictions cover exactly the expected trips and return the holdout rows."""
    actual = predictions_df.toArrow()
    predicate = "true" if "is_training" in actual.column_names else "NOT is_training"
    expected = run_sql(
        f"SELECT medallion, pickup_datetime FROM ({sql.KEYED_TRAIN_TEST_SPLIT}) WHERE {predicate}",
        tables_dir,
    )
    assert_same_rows(actual.select(TRIP_KEY), expected)
    return (
        actual.to_pandas().query("not is_training")
        if "is_training" in actual.column_names
        else actual.to_pandas()
    )


@pytest.mark.parametrize("query", [queries.tree_regression, queries.forest_regression])
def test_regressors_learn_duration_from_distance(spark, planted_dir, query):
    holdout = held_out_rows(query(spark, planted_dir), planted_dir)
    assert (holdout.groupby(list(DURATION_FEATURES)).prediction.nunique() == 1).all()
    baseline_error = (
        (holdout[DURATION_COLUMN] - holdout[DURATION_COLUMN].median()).abs().median()
    )
    assert (
        holdout.prediction - holdout[DURATION_COLUMN]
    ).abs().median() < baseline_error / 2


@pytest.mark.parametrize(
    "query",
    [
        queries.logistic_classification,
        queries.tree_classification,
        queries.forest_classification,
    ],
)
def test_classifiers_learn_rate_code_from_destination(spark, planted_dir, query):
    holdout = held_out_rows(query(spark, planted_dir), planted_dir)
    assert (
        holdout.groupby(list(RATE_FEATURES)).predicted_rate_code.nunique() == 1
    ).all()
    assert (holdout.predicted_rate_code == holdout.rate_code).mean() > 0.9


def test_tuned_tree_learns_rate_code_rule(spark, planted_dir):
    assert (
        queries.tune_rate_tree(spark, planted_dir)
        .where("is_best")
        .first()
        .test_accuracy
        > 0.9
    )


def test_informative_features_have_highest_importance(spark, planted_dir):
    top_features = (
        queries.forest_feature_importance(spark, planted_dir)
        .where("position = 1")
        .select("task", "feature")
    )
    assert_same_rows(
        top_features, [("duration", "trip_distance"), ("rate", "dropoff_longitude")]
    )


def test_modelling_job_learns_both_rules(spark, planted_dir):
    scores = {
        (row.task, row.model): row
        for row in modelling_job(spark, planted_dir).collect()
    }
    assert [row.error for row in scores.values()] == [None] * 6
    assert scores["duration", "Linear Regression"].rmse < 1
    assert all(row.accuracy > 0.9 for row in scores.values() if row.task == "rate")


def test_rerun_scores_with_saved_model_without_training_data(
    spark, at_scale, planted_dir, tmp_path
):
    first_run = saved_rate_model_scoring(
        spark, planted_dir, str(tmp_path / "job")
    ).collect()
    messages = run_sql(
        f"SELECT DISTINCT message_id, rate_code FROM trip_feed WHERE {FAILED_RULE} IS NULL",
        planted_dir,
    )
    assert_same_rows([row[:2] for row in first_run], messages)
    assert sum(
        row.predicted_rate_code == row.rate_code for row in first_run
    ) > 0.9 * len(first_run)

    samples.write_part(
        tmp_path, "trip_feed", run_sql("FROM trip_feed", planted_dir).to_pylist()
    )
    assert_same_rows(
        saved_rate_model_scoring(spark, str(tmp_path), str(tmp_path / "job")), first_run
    )
