"""Entity resolution: assign one id per player across misspellings, namesakes and placeholder names.

Matching rules are applied from strongest to weakest:

1. Rows with the same normalised name and birth years within one year of a common reference year
   form a name cohort.
2. A cohort is split if it repeatedly plays for several franchises at once, or if its playing style
   differs too much between them. Each franchise stint is then a separate player, and two stints are
   merged only if they are consecutive and are mutual best matches in style.
3. A player whose name is one edit away from that of a player with more seasons is merged into that
   player if their birth years and styles match and their seasons overlap only in trades.
4. A placeholder row is assigned to a player who has no record in that season, played for the same
   franchise in an adjacent season, and has the same birth year and a similar style.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from formbook.basketball import PLACEHOLDER_NAME, TRADED_TOTAL
from formbook.clubs import resolve_franchise_codes
from formbook.functions.names import name_key
from formbook.operators.graph import connected_components
from formbook.operators.joins import Lookup, attach, attach_to_wide
from formbook.operators.matching import (
    block_join,
    find_one_edit_pairs,
    with_normalised_name,
)
from formbook.operators.ordering import get_last_rows
from formbook.runtime import pin, checkpoint_result
from formbook.sources.tables import read_archive, read_table

# The style vector holds the square root of each of these stats per minute. It varies little over a
# career.
_STYLE_COUNTS = ["trb", "ast", "blk", "stl", "fga", "fta", "fg3a", "pf"]

# Typical style distance is 0.025 between a player's consecutive seasons and 0.11 between players.
MAX_STYLE_DISTANCE = 0.055
_DIFFERENT_PLAYER_DISTANCE = 0.11

_MIN_AGE = 19
_NAME_COHORT_KEYS = ["key", "generation"]
_PERSON_KEYS = [*_NAME_COHORT_KEYS, "strand"]

# Width of the birth year bands used as the blocking key for typo matching.
_BAND_YEARS = 4

# Columns on which a placeholder row and a candidate player must match exactly.
_BLOCKING_KEYS = ["franchise", "season", "birth_year"]


def resolve_player_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its resolved ``player_id``, canonical name and match type.

    The id is that of the player's first named record. It changes only if a later load merges or
    splits players. ``matched_by`` is ``name`` for the canonical spelling, ``variant`` for any other
    spelling, ``roster`` for a matched placeholder, and ``none`` for an unmatched placeholder, which
    is treated as a separate player.
    """
    records = read_archive(spark, data_dir)
    teams = read_table(spark, data_dir, "teams")
    return checkpoint_result(
        spark, lambda: _resolve_identities(pin(_build_match_features(records, teams)))
    )


def _resolve_identities(df: DataFrame) -> DataFrame:
    is_placeholder = col("key").isin(PLACEHOLDER_NAME.lower(), "")
    output_cols = ["record_id", "name", "season"]
    disambiguated = pin(
        _with_namesake_ids(_with_birth_cohort(df.filter(~is_placeholder)))
    )
    id_lookup = Lookup(_assign_player_ids(disambiguated), _PERSON_KEYS)
    # The style vector dominates the row size, so drop it before joining all rows to their ids.
    named = id_lookup.attach(
        disambiguated.select(*output_cols, *_PERSON_KEYS), reread=True
    )
    unnamed = df.filter(is_placeholder)
    placeholders = unnamed.select(*_BLOCKING_KEYS, "record_id", "style").dropna(
        subset=_BLOCKING_KEYS
    )
    missing_seasons = _find_missing_seasons(
        id_lookup.attach(_find_adjacent_season_rows(placeholders, disambiguated)), named
    )
    unnamed_with_ids = unnamed.join(
        _match_placeholders(placeholders, missing_seasons), "record_id", "left"
    )

    spellings = named.groupBy("player_id", col("name").alias("player_name")).agg(
        count("*").alias("uses"), F.min("record_id").alias("first_use")
    )
    canonical_names = get_last_rows(spellings, ["player_id"], ["uses", "-first_use"])
    union_cols = [*output_cols, "player_id", "key"]
    all_records = named.select(union_cols).union(unnamed_with_ids.select(union_cols))
    matched_by = (
        when(col("player_id").isNull(), "none")
        .when(is_placeholder, "roster")
        .when(col("name") == col("player_name"), "name")
        .otherwise("variant")
    )
    return attach(
        all_records, canonical_names.select("player_id", "player_name"), ["player_id"]
    ).select(
        *output_cols,
        coalesce("player_id", "record_id").alias("player_id"),
        "player_name",
        matched_by.alias("matched_by"),
    )


def _build_match_features(records: DataFrame, teams: DataFrame) -> DataFrame:
    rates = [
        f"if({stat} >= 0 AND mp > 0, sqrt({stat} / mp), NULL)" for stat in _STYLE_COUNTS
    ]
    features = records.withColumn("team", upper("team")).select(
        "record_id",
        "name",
        "season",
        "team",
        expr("season - age AS birth_year"),
        expr(f"team <=> '{TRADED_TOTAL}' AS was_traded"),
        expr(f"array({', '.join(rates)}) AS style"),
    )
    df = attach(
        with_normalised_name(features, "name", "key"),
        resolve_franchise_codes(teams),
        ["team"],
    ).drop("team")
    return df.withColumn("key", name_key("key"))


def _with_birth_cohort(df: DataFrame) -> DataFrame:
    """Add ``generation``, the reference birth year of each row's name cohort.

    Ages can be off by one, so a name's birth years are processed in descending frequency and each
    starts a cohort unless an adjacent year already has. Rows with no age join the youngest cohort
    old enough to play. Most names have a single birth year and are left out of the lookup.
    """
    cohort_years_expr = """aggregate(
        array_compact(sort_array(collect_list(struct(-count, birth_year))).birth_year),
        cast(array() AS array<int>),
        (kept, year) -> if(exists(kept, k -> abs(k - year) <= 1), kept, array_append(kept, year))
    )"""
    year_counts = df.groupBy("key", "birth_year").count()
    cohorts = (
        year_counts.groupBy("key")
        .agg(expr(cohort_years_expr).alias("years"), count("*").alias("stated"))
        .filter("stated > 1")
        .drop("stated")
    )
    cohort_expr = f"""coalesce(
        get(filter(years, year -> abs(year - birth_year) <= 1), 0),
        array_max(filter(years, year -> year <= season - {_MIN_AGE})),
        array_min(years),
        birth_year)"""
    with_years = attach_to_wide(df, cohorts, ["key"])
    return pin(with_years.withColumn("generation", expr(cohort_expr)).drop("years"))


def _with_namesake_ids(df: DataFrame) -> DataFrame:
    """Add ``strand``, an id that disambiguates players in a name cohort (null if unambiguous)."""
    stints = pin(
        df.filter("franchise IS NOT NULL")
        .groupBy(*_NAME_COHORT_KEYS, "franchise")
        .agg(
            F.min("record_id").alias("node"),
            collect_set("season").alias("seasons"),
            _aggregate_style_counts("avg").alias("style"),
        )
    )
    trades = (
        df.filter("was_traded")
        .groupBy(_NAME_COHORT_KEYS)
        .agg(collect_set("season").alias("traded"))
    )
    stints = pin(
        attach_to_wide(
            stints, _find_ambiguous_names(stints, trades), _NAME_COHORT_KEYS, "inner"
        )
    )
    stints = stints.join(
        connected_components(_find_transfer_links(stints)), "node", "left"
    )
    stints = stints.withColumn("strand", coalesce("component", "node"))

    stint_keys = [*_NAME_COHORT_KEYS, "franchise"]
    namesake_ids = stints.select(*stint_keys, "strand")
    matched = attach_to_wide(
        df.filter("franchise IS NOT NULL"), namesake_ids, stint_keys
    )
    without_franchise = df.filter("franchise IS NULL")
    inferred = without_franchise.join(
        _assign_nearest_namesake(without_franchise, stints), "record_id", "left"
    )
    return matched.unionByName(inferred)


def _find_ambiguous_names(stints: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the name cohorts that contain multiple players, with their ``traded`` seasons.

    A single overlapping row may be a wrong team code and a single outlier season may be a data
    error, so neither is enough to flag a cohort.
    """
    untraded_seasons_expr = "array_except(seasons, coalesce(traded, array()))"
    masked_stints = stints.withColumn("style", when(size("seasons") > 2, col("style")))
    return (
        attach(masked_stints, trades, _NAME_COHORT_KEYS)
        .withColumn("season", explode_outer(expr(untraded_seasons_expr)))
        .groupBy(*_NAME_COHORT_KEYS, "traded")
        .agg(
            expr("count(season) - size(collect_set(season)) AS surplus"),
            _style_distance(
                _aggregate_style_counts("min"), _aggregate_style_counts("max")
            ).alias("spread"),
        )
        .filter(f"surplus > 1 OR spread > {_DIFFERENT_PLAYER_DISTANCE}")
        .select(*_NAME_COHORT_KEYS, "traded")
    )


def _find_transfer_links(stints: DataFrame) -> DataFrame:
    """Link consecutive stints that are mutual best matches, with at most one season in between."""

    def get_boundaries(step: int, alias: str) -> DataFrame:
        boundary_expr = (
            f"explode(filter(seasons, s -> NOT array_contains(seasons, s + {step})))"
        )
        boundaries = stints.withColumn("season", expr(boundary_expr))
        return boundaries.withColumn(alias, struct("node", "season", "style"))

    arrival_seasons_expr = "explode(sequence(if(array_contains(traded, season), season, season + 1), season + 2))"
    departures = get_boundaries(1, "old").selectExpr(
        *_NAME_COHORT_KEYS, f"{arrival_seasons_expr} AS season", "old"
    )
    arrivals = get_boundaries(-1, "new").select(*_NAME_COHORT_KEYS, "season", "new")
    candidates = (
        block_join(departures, arrivals, [*_NAME_COHORT_KEYS, "season"])
        .withColumn("gap", _style_distance(col("old.style"), col("new.style")))
        .filter(f"old.node != new.node AND gap <= {MAX_STYLE_DISTANCE}")
        .selectExpr(
            "struct(new.season - old.season, gap, old.node AS old, new.node AS new) AS move",
            "stack(2, old.node, old.season, 'out', new.node, new.season, 'in')"
            " AS (node, season, way)",
        )
    )
    best_matches = candidates.groupBy("node", "season", "way").agg(
        F.min("move").alias("move")
    )
    mutual_matches = (
        best_matches.groupBy("move")
        .agg(expr("min(way) != max(way) AS agreed"))
        .filter("agreed")
    )
    return mutual_matches.select("move.old", "move.new")


def _assign_nearest_namesake(df: DataFrame, stints: DataFrame) -> DataFrame:
    """Assign rows with no franchise the ``strand`` of the nearest stint by season, then by style."""
    season_distance_expr = (
        "greatest(array_min(transform(seasons, s -> abs(s - season))), 1)"
    )
    namesakes = stints.selectExpr(
        *_NAME_COHORT_KEYS, "strand", "seasons", "style AS usual"
    )
    candidates = block_join(
        df.select(*_NAME_COHORT_KEYS, "record_id", "season", "style"),
        namesakes,
        _NAME_COHORT_KEYS,
    )
    style_distance = coalesce(
        _style_distance(col("style"), col("usual")), lit(_DIFFERENT_PLAYER_DISTANCE)
    )
    sort_key = struct(expr(season_distance_expr), style_distance, "strand")
    return candidates.groupBy("record_id").agg(
        F.min(sort_key)["strand"].alias("strand")
    )


def _assign_player_ids(df: DataFrame) -> DataFrame:
    """Map each person key in the non-placeholder rows ``df`` to a ``player_id``."""
    players = pin(
        df.groupBy(_PERSON_KEYS).agg(
            F.min("record_id").alias("node"),
            expr("int(round(avg(birth_year))) AS birth_year"),
            collect_set("season").alias("seasons"),
            expr("collect_set(if(was_traded, season, NULL)) AS traded"),
            _aggregate_style_counts("avg").alias("style"),
        )
    )
    with_components = players.join(
        connected_components(_find_typo_links(players)), "node", "left"
    )
    return with_components.selectExpr(
        *_PERSON_KEYS, "coalesce(component, node) AS player_id"
    )


def _find_typo_links(players: DataFrame) -> DataFrame:
    """Link each player to at most one with more seasons, so a typo can't merge two namesakes."""
    # Also emit the next year's band, so that players born a year apart always share a block.
    bands_expr = f"sequence(floor(birth_year / {_BAND_YEARS}), floor((birth_year + 1) / {_BAND_YEARS}))"
    banded = players.filter("birth_year IS NOT NULL").selectExpr(
        "size(seasons) AS attested",
        *["node", "key", "seasons", "traded", "style", "birth_year"],
        f"explode({bands_expr}) AS band",
    )
    overlap_expr = "array_except(array_intersect(a.seasons, b.seasons), concat(a.traded, b.traded))"
    return (
        find_one_edit_pairs(banded, "key", block=["band"], with_equal=False)
        .filter("abs(a.birth_year - b.birth_year) <= 1")
        .withColumn("gap", _style_distance(col("a.style"), col("b.style")))
        .filter(f"size({overlap_expr}) = 0 AND gap <= {MAX_STYLE_DISTANCE}")
        .groupBy("a.node")
        .agg(expr("min(struct(gap, b.node)).node AS other"))
    )


def _match_placeholders(
    placeholders: DataFrame, missing_seasons: DataFrame
) -> DataFrame:
    """Return ``record_id`` and ``player_id`` for the placeholder rows that match a player."""
    missing_seasons = pin(missing_seasons.withColumnRenamed("style", "usual"))
    candidates = (
        block_join(placeholders, missing_seasons, _BLOCKING_KEYS)
        .withColumn("gap", _style_distance(col("style"), col("usual")))
        .filter(f"gap <= {MAX_STYLE_DISTANCE}")
        .select("record_id", "season", "player_id", "gap")
    )
    best_per_record = get_last_rows(candidates, ["record_id"], ["-gap", "player_id"])
    best_per_season = get_last_rows(
        best_per_record, ["player_id", "season"], ["-gap", "record_id"]
    )
    return best_per_season.select("record_id", "player_id")


def _find_adjacent_season_rows(placeholders: DataFrame, named: DataFrame) -> DataFrame:
    """Shift named rows by one season each way and keep those that match a placeholder's block."""
    adjacent = named.selectExpr(
        *_PERSON_KEYS,
        "franchise",
        "birth_year",
        "style",
        "record_id",
        "explode(array(season - 1, season + 1)) AS season",
    )
    blocks = placeholders.select(_BLOCKING_KEYS).distinct()
    adjacent, blocks = (
        df.withColumn("block", xxhash64(*_BLOCKING_KEYS)) for df in (adjacent, blocks)
    )
    return pin(
        attach_to_wide(adjacent, blocks, ["block", *_BLOCKING_KEYS], "semi").drop(
            "block"
        )
    )


def _find_missing_seasons(adjacent: DataFrame, named: DataFrame) -> DataFrame:
    """Return each player's adjacent seasons that have a placeholder row but none for the player."""
    candidates = adjacent.select(*_BLOCKING_KEYS, "player_id", "style", "record_id")
    played_seasons = named.select("player_id", "season").distinct()
    deduplicated = get_last_rows(
        candidates, [*_BLOCKING_KEYS, "player_id"], ["record_id"]
    ).drop("record_id")
    return deduplicated.join(played_seasons, ["player_id", "season"], "anti")


def _aggregate_style_counts(agg_func: str) -> Column:
    return array(*(expr(f"{agg_func}(style[{i}])") for i in range(len(_STYLE_COUNTS))))


def _style_distance(left: Column, right: Column) -> Column:
    """Return the RMS difference over the stats present in both vectors, or null if there are none."""
    squared_diffs = array_compact(zip_with(left, right, lambda x, y: (x - y) ** 2))
    total = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return sqrt(try_divide(total, size(squared_diffs)))
