"""Entity resolution for player names: different players with one name, and spelling variants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, when, zeroifnull

from formbook.operators.joins import attach
from formbook.operators.matching import find_one_edit_pairs, with_normalised_name
from formbook.sources.tables import read_archive


def split_namesakes(
    spark: SparkSession, data_dir: str, max_year_gap: int = 2
) -> DataFrame:
    """Disambiguate players who share a name by birth year and compute each player's experience.

    Ages are sometimes off by one, so consecutive birth years at most ``max_year_gap`` apart are
    treated as the same person.
    """
    records = read_archive(spark, data_dir).selectExpr(
        "record_id", "name", "age", "season - age AS birth_year"
    )
    name_window = Window.partitionBy("name")
    birth_window = name_window.orderBy("birth_year")
    birth_year = col("birth_year")
    is_new_person = birth_year - lag(birth_year).over(birth_window) > max_year_gap
    persons = (
        records.groupBy("name", "birth_year")
        .agg(F.min("age").alias("first_age"))
        .withColumn("starts_person", is_new_person)
        .withColumn(
            "person_no",
            when(
                birth_year.isNotNull(), 1 + count_if("starts_person").over(birth_window)
            ),
        )
        .select(
            "name",
            "birth_year",
            col("person_no").cast("int"),
            zeroifnull(F.max("person_no").over(name_window))
            .cast("int")
            .alias("persons"),
            F.min("first_age")
            .over(Window.partitionBy("name", "person_no"))
            .alias("first_age"),
        )
    )
    return attach(records, persons, ["name", "birth_year"]).selectExpr(
        "record_id",
        "name",
        "birth_year",
        "person_no",
        "persons",
        "age - first_age AS experience",
    )


def name_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name pairs that share a birth year and are within edit distance 1 once normalised."""
    spellings = (
        read_archive(spark, data_dir)
        .filter("age IS NOT NULL")
        .selectExpr("name", "season - age AS birth_year")
        .distinct()
    )
    return (
        find_one_edit_pairs(
            with_normalised_name(spellings, "name", "form"),
            "form",
            block=["birth_year"],
        )
        .groupBy(
            col("a.name").alias("name_a"), col("b.name").alias("name_b"), "distance"
        )
        .agg(F.min("a.birth_year").alias("birth_year"))
    )
