"""DuckDB SQL equivalent of the report in :mod:`formbook.plans.customers`."""

from formbook.archive_sql import build_scores_sql

CUSTOMER_YEAR_SCORES_SQL = f"""
WITH panel AS (
    SELECT o_custkey AS entity_id, year(o_orderdate)::INTEGER AS season,
           count(DISTINCT o_orderkey) AS gp,
           count(*) / gp AS fga,
           count(*) FILTER (l_returnflag <> 'R') / count(*) AS fg_pct,
           count(*) FILTER (l_discount > 0.045) / gp AS fta,
           count(*) FILTER (l_discount > 0.045 AND l_linestatus = 'F')
               / greatest(count(*) FILTER (l_discount > 0.045), 1) AS ft_pct,
           count(*) FILTER (l_quantity >= 40) / gp AS fg3,
           sum(l_quantity) / gp AS trb,
           count(*) FILTER (l_tax < 0.025) / gp AS ast,
           count(*) FILTER (l_discount > 0.085) / gp AS stl,
           count(*) FILTER (o_orderpriority = '1-URGENT') / gp AS blk,
           count(*) FILTER (l_returnflag = 'R') / gp AS tov,
           sum(l_extendedprice) / 1000 / gp AS pts
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY 1, 2)
SELECT entity_id, season, gp, season - min(season) OVER (PARTITION BY entity_id) AS experience,
       z_total, n_total
FROM {build_scores_sql("panel")}
"""
