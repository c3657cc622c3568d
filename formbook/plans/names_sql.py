"""DuckDB SQL equivalent of the namesake report in :mod:`formbook.plans.names`."""

SPLIT_NAMESAKES_SQL = """
WITH born AS (SELECT record_id, name, age, season - age AS birth_year FROM player_seasons),
years AS (SELECT DISTINCT name, birth_year FROM born WHERE age IS NOT NULL),
starts AS (
    SELECT name, list(birth_year) AS first_years FROM years a
    WHERE NOT EXISTS (SELECT 1 FROM years b
                      WHERE b.name = a.name AND a.birth_year - b.birth_year IN (1, 2))
    GROUP BY name),
numbered AS (
    SELECT *, nullif(len(list_filter(first_years, lambda y: y <= birth_year)), 0) AS person
    FROM born LEFT JOIN starts USING (name))
SELECT record_id, name, birth_year, person::INTEGER AS person_no,
       coalesce(len(first_years), 0)::INTEGER AS persons,
       age - min(age) OVER (PARTITION BY name, person) AS experience
FROM numbered
"""
