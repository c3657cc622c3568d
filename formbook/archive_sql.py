"""Window-based DuckDB reference SQL for scores, primary records and careers, used by tests."""

from formbook.basketball import (
    CATEGORIES,
    CATEGORY_NAMES,
    COUNTING_CATEGORIES,
    RATE_CATEGORIES,
)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render ``template`` for each name, substituting it for every ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def build_scores_sql(
    relation: str,
    cohort: str = "season",
    pool: str = "true",
    default_score: str = "NULL",
) -> str:
    """Build a subquery that scores each row against the rows in its cohort matching ``pool``."""

    def cohort_agg(function: str, x: str) -> str:
        return f"{function}(CASE WHEN {pool} THEN {x} END) OVER (PARTITION BY {cohort})"

    def has_variance(x: str) -> str:
        return f"{cohort_agg('max', x)} - {cohort_agg('min', x)} >= 1e-9"

    def sum_terms(terms: list[str]) -> str:
        sum_expr = expand_template(f"coalesce(#, {default_score}, 0)", terms, " + ")
        return f"CASE WHEN cohort_rows > 0 THEN {sum_expr} END"

    inputs = [f"coalesce({c.column}, 0) AS x_{c.name}" for c in COUNTING_CATEGORIES]
    for c in RATE_CATEGORIES:
        rate = f"coalesce({c.column}, 0)"
        impact = f"({rate} - {cohort_agg('avg', rate)}) * coalesce({c.attempts}, 0)"
        inputs.append(
            f"CASE WHEN {has_variance(rate)} THEN {impact} ELSE 0 END AS x_{c.name}"
        )
    z_scores = [
        f"CASE WHEN {has_variance(x)} THEN {c.sign} * ({x} - {cohort_agg('avg', x)}) / "
        f"{cohort_agg('stddev_samp', x)} END AS z_{c.name}"
        for c in CATEGORIES
        for x in [f"x_{c.name}"]
    ]
    z_cols, n_cols = (
        [f"{prefix}_{name}" for name in CATEGORY_NAMES] for prefix in "zn"
    )
    value_cols = [f"x_{c.name}" if c.attempts else f"z_{c.name}" for c in CATEGORIES]
    return f"""(
        WITH inputs AS (SELECT *, {", ".join(inputs)}, {cohort_agg("count", "1")} AS cohort_rows
                        FROM {relation}),
        standardised AS (SELECT *, {", ".join(z_scores)} FROM inputs),
        normalised AS (SELECT *, {expand_template(f"z_# / {cohort_agg('max', 'abs(z_#)')} AS n_#", CATEGORY_NAMES)}
                       FROM standardised)
        SELECT * REPLACE ({expand_template(f"coalesce(#, {default_score}) AS #", z_cols + n_cols)}),
               {sum_terms(value_cols)} AS z_total, {sum_terms(z_cols)} AS z_sum, {sum_terms(n_cols)} AS n_total
        FROM normalised)"""


def build_season_stats_sql(relation: str, season_col: str = "season") -> str:
    """Build a query for the published per-season means and standard deviations."""
    return f"""
        SELECT {season_col}, count(*) AS row_count,
               {expand_template("avg(coalesce(#, 0)) AS #_avg", [c.column for c in CATEGORIES])},
               {expand_template("stddev_samp(coalesce(#, 0)) AS #_sd", [c.column for c in COUNTING_CATEGORIES])}
        FROM {relation} GROUP BY {season_col}"""


def build_careers_sql(scores: str) -> str:
    """Build a subquery that sequences the scored rows within each career."""
    return f"""(
        SELECT record_id, name, season, age, experience,
               row_number() OVER career AS career_row, lag(record_id) OVER career AS previous_id,
               z_total, n_total,
               z_total - lag(z_total) OVER career AS delta_z,
               n_total - lag(n_total) OVER career AS delta_n
        FROM (SELECT *, age - min(age) OVER (PARTITION BY name) AS experience
              FROM (SELECT * REPLACE (coalesce(age, 0) AS age) FROM {scores}))
        WINDOW career AS (
            PARTITION BY name
            ORDER BY experience, season, team NULLS FIRST, z_total, n_total, record_id)
    )"""


SCORED = build_scores_sql("player_seasons")

CAREERS = build_careers_sql(SCORED)

PRIMARY_RECORDS = f"""(
    SELECT *, count(*) OVER (PARTITION BY name, season) - 1 AS other_rows FROM {SCORED}
    QUALIFY row_number() OVER (
        PARTITION BY name, season
        ORDER BY coalesce(team = 'TOT', false) DESC, gp DESC NULLS LAST, record_id DESC) = 1)"""

LATEST_SEASON = "(SELECT max(season) FROM player_seasons)"

PRIMARY_POSITION = """CASE WHEN upper(split_part(pos, '-', 1)) IN ('PG', 'SG', 'SF', 'PF', 'C')
                        THEN upper(split_part(pos, '-', 1)) ELSE 'other' END"""
