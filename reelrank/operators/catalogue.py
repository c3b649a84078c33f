"""Cleaning and joining the film tables. A film is in the catalogue if it has a title."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import coalesce_to_empty_array
from reelrank.functions.text import parse_person_id, tokenize_title, year_in_title
from reelrank.operators.labels import (
    collect_labels,
    genre_lists,
    label_flags,
    label_vocabulary,
)
from reelrank.operators.skew import salted_join
from reelrank.session import materialize
from reelrank.sources.tables import Tables

CREDIT_TABLES = {"director": "film_directors", "writer": "film_writers"}
FEATURE_LISTS = ("genres", "director_ids", "writer_ids")

# Sentinels for a missing person: the default, and one for models that require non-negative ids.
MISSING_PERSON = -999
MISSING_PERSON_TOKEN = 0


def person_credits(tables: Tables, role: str) -> DataFrame:
    """Return the parseable credits for `role` as item_id and `{role}_id`, keeping duplicates."""
    person_id = parse_person_id(F.col(role)).alias(f"{role}_id")
    credits = tables[CREDIT_TABLES[role]].select("item_id", person_id)
    return credits.filter(F.col(f"{role}_id").isNotNull())


def rejected_credits(tables: Tables) -> DataFrame:
    """Return the credits that `person_credits` cannot parse, as item_id, role and raw credit."""
    directors, writers = (
        tables[table].select(
            "item_id", F.lit(role).alias("role"), F.col(role).alias("credit")
        )
        for role, table in CREDIT_TABLES.items()
    )
    return directors.unionByName(writers).filter(
        parse_person_id(F.col("credit")).isNull()
    )


def join_attributes(films: DataFrame, *attributes: DataFrame) -> DataFrame:
    """Left-join attribute tables on item_id. Tables with one row per film preserve the row count."""
    for table in attributes:
        films = films.join(table, "item_id", "left")
    return films


def impute_year(titles: DataFrame, years: DataFrame) -> DataFrame:
    """Fill missing release years from the title, recording each year's origin in `year_source`."""
    given_year = F.col("release_year")
    title_year = year_in_title(F.col("title"))
    source = F.when(given_year.isNotNull(), "given").when(
        title_year.isNotNull(), "title"
    )
    return join_attributes(titles, years).select(
        "item_id",
        F.coalesce(given_year, title_year).alias("release_year"),
        source.otherwise("missing").alias("year_source"),
    )


def _join_credits(tables: Tables) -> DataFrame:
    return join_attributes(
        tables["film_titles"].select("item_id"),
        genre_lists(tables["film_genres"]),
        tables["film_years"],
        person_credits(tables, "director"),
        person_credits(tables, "writer"),
    )


def build_item_table(tables: Tables) -> DataFrame:
    """Build one row per film, director and writer, with multi-hot genres and the release year.

    item_id is not unique here, so join the log to `film_profiles` instead to avoid fan-out.
    """
    genre_flags = label_flags(
        F.col("genres"), label_vocabulary(tables["film_genres"], "genre")
    )
    person_cols = ["director_id", "writer_id"]
    return _join_credits(tables).select(
        "item_id", *person_cols, *genre_flags, "release_year"
    )


def item_sequence_layout(tables: Tables) -> DataFrame:
    """Return the rows of `build_item_table` with the genres as a single array column."""
    return _join_credits(tables).select(
        "item_id",
        "release_year",
        F.col("genres").alias("genre"),
        "director_id",
        "writer_id",
    )


def fill_missing_people(tables: Tables) -> DataFrame:
    """Return one row per film, distinct director and distinct writer, with sentinels for nulls."""
    credits = [person_credits(tables, role).distinct() for role in CREDIT_TABLES]
    sentinels = {"id": MISSING_PERSON, "token": MISSING_PERSON_TOKEN}
    return join_attributes(tables["film_titles"], *credits).select(
        "item_id",
        *(
            F.coalesce(f"{role}_id", F.lit(sentinel)).alias(f"{role}_{suffix}")
            for suffix, sentinel in sentinels.items()
            for role in CREDIT_TABLES
        ),
    )


def _fill_null_lists(df: DataFrame, columns: list[str]) -> DataFrame:
    array_cols = [coalesce_to_empty_array(name).alias(name) for name in FEATURE_LISTS]
    return df.select(*columns, "release_year", *array_cols)


def with_film_features(films: DataFrame, tables: Tables) -> DataFrame:
    """Add each film's release_year and its sorted genres, director_ids and writer_ids."""
    credit_lists = [
        collect_labels(
            person_credits(tables, role), "item_id", f"{role}_id", f"{role}_ids"
        )
        for role in CREDIT_TABLES
    ]
    joined = join_attributes(
        films, tables["film_years"], genre_lists(tables["film_genres"]), *credit_lists
    )
    return _fill_null_lists(joined, films.columns)


def film_features(tables: Tables) -> DataFrame:
    """Apply `with_film_features` to every film in any feature table, with or without a title."""
    table_names = ("film_years", "film_genres", *CREDIT_TABLES.values())
    films = reduce(
        DataFrame.union, (tables[name].select("item_id") for name in table_names)
    )
    return with_film_features(films.distinct(), tables)


def lookup_film_features(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the `with_film_features` columns using a salted join, for input skewed on item_id."""
    joined = salted_join(df, materialize(film_features(tables)), "item_id", how="left")
    return _fill_null_lists(joined, df.columns)


def film_profiles(tables: Tables) -> DataFrame:
    """Return exactly one row per film, with its title and all its features."""
    return with_film_features(tables["film_titles"].select("item_id", "title"), tables)


def titled_item_layout(tables: Tables) -> DataFrame:
    """Return one row per film with its tokenized title, imputed year and feature arrays."""
    years = impute_year(tables["film_titles"], tables["film_years"]).drop("year_source")
    return join_attributes(film_profiles(tables).drop("release_year"), years).select(
        "item_id",
        tokenize_title(F.col("title")).alias("title"),
        "release_year",
        *(F.col(name).alias(name.removesuffix("s")) for name in FEATURE_LISTS),
    )
