"""Models are evaluated on held-out rows and must handle dirty or very small inputs."""

import random

import numpy as np
import pytest

from formbook.archive_sql import PRIMARY_RECORDS, SCORED
from formbook.basketball import (
    CATEGORY_NAMES,
    MEASURES,
    PLACEHOLDER_NAME,
    POSITIONS,
    Z_COLUMNS,
)
from formbook.models import fitting
from formbook.models.forecast import career_path_forecast
from formbook.models.gaps import impute_untracked_stats, position_model
from formbook.models.identity import resolve_player_identity
from formbook.models.outlook import career_exit_model, next_season_model
from formbook.models.styles import player_archetypes, style_components
from formbook.plans.mobility import league_translations
from formbook.plans.reliability import steadied_shooting
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_record, write_tables


def table(data_dir: str, sql: str):
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_next_season_model_beats_previous_season_baseline(spark, sample_dir):
    predictions = to_pandas(next_season_model(spark, sample_dir))
    holdout_sql = f"""
        WITH main AS MATERIALIZED {PRIMARY_RECORDS}
        SELECT b.name, b.season, a.z_total AS previous_z, b.z_total AS actual_z
        FROM main a JOIN main b ON a.name = b.name AND b.season = a.season + 1
        WHERE b.season > 2010"""
    assert_same_rows(
        next_season_model(spark, sample_dir).drop("predicted_z"),
        run_sql(holdout_sql, sample_dir),
    )
    error = np.linalg.norm(predictions.predicted_z - predictions.actual_z)
    assert error <= 0.95 * np.linalg.norm(predictions.previous_z - predictions.actual_z)


def test_exit_model_meets_minimum_auc_and_is_calibrated(spark, sample_dir):
    result = to_pandas(career_exit_model(spark, sample_dir))
    holdout_sql = "SELECT DISTINCT name, season FROM player_seasons WHERE season BETWEEN 2010 AND 2015"
    assert len(result) == len(table(sample_dir, holdout_sql))
    positives = result.exit_risk[result.absent_next]
    negatives = result.exit_risk[~result.absent_next]
    assert (positives.to_numpy()[:, None] > negatives.to_numpy()).mean() >= 0.6
    assert result.exit_risk.mean() == pytest.approx(result.absent_next.mean(), abs=0.04)


def test_predictions_have_no_leakage_from_later_seasons(spark, sample_dir, tmp_path):
    modified_sql = """
        SELECT * REPLACE (if(season > 2011, 0, pts) AS pts, if(season > 2011, 18, age) AS age)
        FROM player_seasons WHERE season <= 2012"""
    modified_dir = write_tables(
        tmp_path, player_seasons=run_sql(modified_sql, sample_dir).to_pylist()
    )
    for model, last_season in ((next_season_model, 2012), (career_exit_model, 2011)):
        results = [
            model(spark, data_dir).drop("actual_z")
            for data_dir in (sample_dir, modified_dir)
        ]
        assert_same_rows(
            *[result.where(f"season <= {last_season}") for result in results]
        )


def test_position_model_meets_minimum_accuracy(spark, sample_dir):
    predictions = to_pandas(position_model(spark, sample_dir))
    labelled = predictions.dropna(subset="listed_pos")
    assert (labelled.season > 2010).all() and predictions.predicted_pos.isin(
        POSITIONS
    ).all()
    assert (labelled.listed_pos == labelled.predicted_pos).mean() >= 0.65


def test_imputed_stats_explain_at_least_half_of_observed_variance(spark, sample_dir):
    imputed = to_pandas(impute_untracked_stats(spark, sample_dir))
    assert (imputed.estimate >= 0).all() and imputed.measure.nunique() == 3
    for _, observed in imputed.dropna().groupby("measure"):
        assert (observed.season <= 1985).all()
        assert (
            (observed.estimate - observed.recorded) ** 2
        ).mean() <= 0.5 * observed.recorded.var()


def test_shrinkage_estimates_predict_next_season_better_than_raw_rates(
    spark, sample_dir
):
    names = table(sample_dir, f"SELECT record_id, name FROM {PRIMARY_RECORDS}")
    shots = to_pandas(steadied_shooting(spark, sample_dir)).merge(names)
    next_season = shots.assign(season=shots.season - 1).query("attempts >= 100")
    pairs = shots.merge(
        next_season, on=["name", "season", "shot"], suffixes=("", "_next")
    )
    for _, group in pairs.groupby("shot"):
        raw_error = np.linalg.norm(group.rate - group.rate_next)
        assert np.linalg.norm(group.steadied_rate - group.rate_next) < raw_error


def test_archetype_clusters_are_compact_and_assigned_by_nearest_centroid(
    spark, sample_dir
):
    result = to_pandas(player_archetypes(spark, sample_dir)).sort_values("record_id")
    points = (
        table(sample_dir, f"FROM {SCORED} ORDER BY record_id")[Z_COLUMNS]
        .fillna(0)
        .to_numpy()
    )
    labels = result.archetype.to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.46 * (points**2).sum()


def test_components_are_the_leading_eigenvectors(spark, data_dir):
    covariance = table(data_dir, f"FROM {SCORED}")[Z_COLUMNS].fillna(0).cov().to_numpy()
    variances = np.linalg.eigvalsh(covariance)[::-1]
    loadings = to_pandas(style_components(spark, data_dir))
    assert len(loadings) == 27
    for component, rows in loadings.groupby("component"):
        axis = rows.set_index("category").loading[CATEGORY_NAMES].to_numpy()
        np.testing.assert_allclose(
            covariance @ axis, variances[component - 1] * axis, atol=1e-9
        )
        np.testing.assert_allclose(
            rows.variance_share, variances[component - 1] / variances.sum()
        )
        assert np.linalg.norm(axis) == pytest.approx(1) and axis.max() >= -axis.min()


def test_forecast_is_accurate_and_calibrated_in_ten_year_backtest(
    spark, sample_dir, tmp_path
):
    history = run_sql(
        "FROM player_seasons WHERE season <= 2005", sample_dir
    ).to_pylist()
    forecast = to_pandas(
        career_path_forecast(spark, write_tables(tmp_path, player_seasons=history))
    )
    active_names = {row["name"] for row in history if row["season"] == 2005} - {
        PLACEHOLDER_NAME
    }
    assert sorted(forecast.name[forecast.seasons_ahead == 1]) == sorted(active_names)

    outcomes = table(sample_dir, f"SELECT name, season, z_total FROM {PRIMARY_RECORDS}")
    backtest = forecast[forecast.season <= 2015].merge(outcomes, how="left")
    played = backtest.dropna(subset="z_total")
    assert len(played) == pytest.approx(backtest.play_chance.sum(), rel=0.15)
    in_interval = played.z_total.between(played.z_low, played.z_high)
    assert in_interval.mean() == pytest.approx(0.8, abs=0.08)
    mae = (played.z_total - played.z_expected).abs().mean()
    assert mae < 0.7 * (played.z_total - played.z_total.median()).abs().mean()


def test_forecast_covers_long_careers_in_full_and_excludes_placeholder(spark, tmp_path):
    careers = [(f"P{n}", 1960 + n % 5, 31) for n in range(20)]
    careers += [("New", 2016, 1), (PLACEHOLDER_NAME, 1960, 57)]
    seasons = [
        (name, debut + n, 19 + n)
        for name, debut, years in careers
        for n in range(years)
    ]
    records = [
        make_record(n, name, season, age=age)
        for n, (name, season, age) in enumerate(seasons)
    ]
    forecast = to_pandas(
        career_path_forecast(spark, write_tables(tmp_path, player_seasons=records))
    )
    assert set(forecast.name) == {"New"}
    assert sorted(forecast.seasons_ahead) == list(range(1, 31))


def test_non_convergence_is_logged(spark, monkeypatch, caplog):
    train_df = spark.range(200).selectExpr(
        "array(sin(id), id / 50) AS features", "id % 7 < 2 AS y"
    )
    fitting.fit_binary_classifier(train_df, "y")
    assert "converge" not in caplog.text
    monkeypatch.setattr(fitting, "_MAX_ITERATIONS", 1)
    fitting.fit_binary_classifier(train_df, "y")
    assert "did not converge" in caplog.text


def test_synthetic_league_effect_is_recovered_from_transfers_only(spark, tmp_path):
    def make_row(record_id, player, season, team):
        points = 10.0 + player // 4 + 5 * (team == "E")
        return {
            **make_record(0, f"P{player}", season, team=team, pts=points),
            "record_id": record_id,
        }

    team_pairs = ["HH", "HE", "EH", "EE"] * 5
    records = [
        make_row(2 * n + i, n, 2000 + i, pair[i])
        for n, pair in enumerate(team_pairs)
        for i in (0, 1)
    ]
    teams = [{"team": "H", "league": "hard"}, {"team": "E", "league": "easy"}]
    result = league_translations(
        spark, write_tables(tmp_path, player_seasons=records, teams=teams)
    )
    effect = 5 / np.std([record["pts"] for record in records[::2]], ddof=1)
    rows = result.select(
        "from_league", "to_league", "moves", "net_change", "to_ease"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        pytest.approx(("easy", "hard", 5, -effect, -effect)),
        pytest.approx(("hard", "easy", 5, effect, effect)),
    ]


def test_identity_resolution_handles_corrupted_names(spark, sample_dir, tmp_path):
    # These name corruptions are synthetic.
    corruptions = {
        "case": str.upper,
        "typo": lambda name: name[:-2] + name[-1],
        "turned": lambda name: ", ".join(reversed(name.split(" ", 1))),
        "hidden": lambda name: PLACEHOLDER_NAME,
    }
    rng = random.Random(5)
    long_careers_sql = """FROM player_seasons WHERE regexp_full_match(name, '[A-Za-z]+ [A-Z][a-z]+')
                      QUALIFY count(*) OVER (PARTITION BY name, season - age) BETWEEN 6 AND 20"""
    careers = (
        table(sample_dir, long_careers_sql)
        .query("name != @PLACEHOLDER_NAME")
        .groupby("name")
    )
    cases = {
        ids[3]: (ids[0], rng.choice(list(corruptions)))
        for ids in careers.record_id.agg(sorted)
    }
    records = run_sql("FROM player_seasons", sample_dir).to_pylist()
    for row in records:
        if row["record_id"] in cases:
            row["name"] = corruptions[cases[row["record_id"]][1]](row["name"])
    teams = run_sql("FROM teams", sample_dir).to_pylist()
    data_dir = write_tables(tmp_path, player_seasons=records, teams=teams)

    resolved = to_pandas(resolve_player_identity(spark, data_dir)).set_index(
        "record_id"
    )
    assert len(resolved) == len(records) and resolved.index.is_unique
    outcomes = {corruption: [] for corruption in corruptions}
    for corrupted_id, (intact_id, corruption) in cases.items():
        if resolved.matched_by[corrupted_id] != "none":
            outcomes[corruption].append(
                resolved.player_id[corrupted_id] == resolved.player_id[intact_id]
            )
    assert all(np.mean(is_correct) >= 0.9 for is_correct in outcomes.values())
    assert len(outcomes["hidden"]) >= 0.5 * len(cases) / len(corruptions)


def test_distinct_players_with_same_or_similar_names_are_not_merged(
    spark, tmp_path, either_size
):
    def make_row(record_id, name, season, age):
        return {
            **make_record(0, name, season, age=age, mp=30.0),
            "record_id": record_id,
        }

    father = [make_row(1, "Bo East", 1980, 22), make_row(2, "East, Bo", 1981, 24)]
    father += [make_row(3, "BO EAST", 1982, None)]
    son = [
        make_row(4, "Bo East", 2010, 22),
        make_row(5, "Бо Еаст", 2011, None),
        make_row(6, "Bo Est", 2012, 24),
    ]
    unrelated = [
        make_row(7, "Jo East", 1980, 22),
        make_row(8, PLACEHOLDER_NAME, 1990, 40),
    ]
    data_dir = write_tables(
        tmp_path, player_seasons=father + son + unrelated, teams=[{"team": "T0"}]
    )
    resolved = resolve_player_identity(spark, data_dir).orderBy("record_id").collect()
    assert [row.player_id for row in resolved] == [1, 1, 1, 4, 4, 4, 7, 8]


def test_players_with_same_name_and_age_are_tracked_across_teams(spark, tmp_path):
    def make_row(record_id, name, season, team, **stats):
        record = make_record(
            0, name, season, age=season - 1980, team=team, mp=30.0, **stats
        )
        return {**record, "record_id": record_id}

    guard = [
        make_row(10 + i, "Al West", 2000 + i, f"T{i}", ast=9.0, trb=2.0)
        for i in range(3)
    ]
    centre = [
        make_row(20 + i, "Al West", 2001 + i, f"T{5 + i}", ast=1.0, trb=12.0)
        for i in range(3)
    ]
    anonymous = [make_row(30 + i, "N. N.", 1999, f"T{i}") for i in range(10)]
    teams = [{"team": f"T{i}"} for i in range(10)]
    data_dir = write_tables(
        tmp_path, player_seasons=guard + centre + anonymous, teams=teams
    )
    resolved = resolve_player_identity(spark, data_dir).orderBy("record_id").collect()
    assert [row.player_id for row in resolved] == [10] * 3 + [20] * 3 + list(
        range(30, 40)
    )


GUARD = {"ast": 9.0, "trb": 2.0, "blk": 0.1}
CENTRE = {"ast": 1.0, "trb": 12.0, "blk": 3.0}


def career(
    name: str, birth_year: int, teams: list[str], stats: dict, first_age: int = 22
) -> list[dict]:
    age_team_pairs = enumerate(teams, first_age)
    return [
        make_record(0, name, birth_year + age, age=age, team=team, mp=30.0, **stats)
        for age, team in age_team_pairs
    ]


def assert_one_id_per_person(spark, output_dir, careers: list[list[dict]]) -> None:
    labelled_rows = [(label, row) for label, rows in enumerate(careers) for row in rows]
    records = [
        {**row, "record_id": record_id}
        for record_id, (_, row) in enumerate(labelled_rows)
    ]
    teams = [{"team": team} for team in {row["team"] for row in records} - {"TOT"}]
    data_dir = write_tables(output_dir, player_seasons=records, teams=teams)
    ids = (
        to_pandas(resolve_player_identity(spark, data_dir))
        .sort_values("record_id")
        .player_id
    )
    assert list(ids.factorize()[0]) == [label for label, _ in labelled_rows]


@pytest.mark.parametrize("crowd", [9, 200])
def test_many_players_with_same_name_get_distinct_ids(spark, tmp_path, crowd):
    careers = [career("John Smith", 1970, [f"T{n}"] * 5, GUARD) for n in range(crowd)]
    assert_one_id_per_person(spark, tmp_path, careers)


def test_same_name_players_with_close_birth_years_or_consecutive_careers_are_not_merged(
    spark, tmp_path
):
    careers = [
        career("Al West", 1960 + 2 * n, [f"T{n}"], [GUARD, CENTRE][n % 2])
        for n in range(6)
    ]
    careers += [career("Bo East", 1970, ["A", "A", "A", "TOT", "B", "A"], GUARD)]
    careers += [career("Bo East", 1970, ["C"] * 3, CENTRE, first_age=28)]
    assert_one_id_per_person(spark, tmp_path, careers)


def test_other_placeholders_on_a_roster_do_not_prevent_a_match(spark, tmp_path):
    known_career = career("Al West", 1970, ["A"] * 3, GUARD)
    known_career[1] |= {"name": PLACEHOLDER_NAME, "trb": 2.4}
    dissimilar_careers = [
        [{**known_career[1], "trb": trb, "blk": 25.0}] for trb in (1.9, 2.1, 2.2, 2.5)
    ]
    assert_one_id_per_person(spark, tmp_path, [known_career, *dissimilar_careers])


@pytest.mark.parametrize(
    "seasons", [[2011, 2012, 2013], [1980, 2009, 2010, 2011, 2012]]
)
def test_models_handle_little_or_no_training_data(spark, tmp_path, seasons):
    null_fields = dict.fromkeys(["age", "gp", *MEASURES])
    records = [make_record(season, "Al", season, **null_fields) for season in seasons]
    data_dir = write_tables(tmp_path, player_seasons=records)
    assert (
        np.isfinite(to_pandas(next_season_model(spark, data_dir)).predicted_z).sum()
        == 2
    )
    assert (
        to_pandas(career_exit_model(spark, data_dir)).exit_risk.between(0, 1).sum() == 2
    )
    assert (
        to_pandas(position_model(spark, data_dir)).predicted_pos.isin(POSITIONS).all()
    )
    assert list(to_pandas(impute_untracked_stats(spark, data_dir)).estimate) == [
        0
    ] * 3 * len(seasons)
    assert set(to_pandas(player_archetypes(spark, data_dir)).distance) == {0}
    assert style_components(spark, data_dir).isEmpty()
