"""Declarative data-quality rules for roster batches.

The suite has 39 rules of nine kinds. All scan-based rules of all batches are
evaluated by a single grouped aggregation (one pass over the data, combined
map-side); schema rules (column order, type families) are read from the
DataFrame's schema and need no scan. Results come back in long form,
``(group..., rule_id, observed, success)``, so a gate can decide per batch and
the results can be stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlake.config import FEET, ROLES, ROSTER_COLUMNS, ROW_COUNT_BOUNDS
from squadlake.operators.roster import STAGED_ROSTER_CTES

# Minimum non-NULL share per column.
NOT_NULL_RULES = [
    ("name", 1.0),
    ("team", 1.0),
    ("league", 1.0),
    ("age", 0.95),
    ("height", 0.43),
    ("foot", 0.64),
    ("joined", 0.75),
    ("nationality", 0.99),
    ("nation_flag_url", 0.99),
    ("player_transfermarkt_id", 1.0),
    ("player_picture_url", 1.0),
    ("updated_on", 1.0),
    ("season", 1.0),
]

# Inclusive range of distinct non-NULL values over non-NULL values.
UNIQUE_RATIO_RULES = [("name", 0.9, 1.0), ("team", 0.02, 0.06), ("date_of_birth", 0.65, 0.9)]

# Expected type family per column; date columns are not checked.
TYPE_RULES = [
    ("name", "string"),
    ("team", "string"),
    ("league", "string"),
    ("role", "string"),
    ("foot", "string"),
    ("nationality", "string"),
    ("nation_flag_url", "string"),
    ("player_picture_url", "string"),
    ("age", "integer"),
    ("height", "integer"),
    ("player_transfermarkt_id", "integer"),
    ("season", "integer"),
    ("market_value", "floating"),
]

# Inclusive ranges for the column minimum, maximum and mean.
MIN_RULES = [("age", 10, 18), ("height", 155, 165)]
MAX_RULES = [("age", 35, 63), ("height", 30, 500)]
MEAN_RULES = [("height", 176, 186)]

_FAMILIES = {
    "string": (T.StringType, T.VarcharType, T.CharType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "floating": (T.FloatType, T.DoubleType),
}

BOOKKEEPING_COLUMNS = ("load_id", "loaded_at")


@dataclass
class Suite:
    """Rule parameters; the defaults are the published suite."""

    row_bounds: tuple[int, int] = ROW_COUNT_BOUNDS
    not_null: list = field(default_factory=lambda: list(NOT_NULL_RULES))
    unique_ratio: list = field(default_factory=lambda: list(UNIQUE_RATIO_RULES))
    types: list = field(default_factory=lambda: list(TYPE_RULES))
    minimum: list = field(default_factory=lambda: list(MIN_RULES))
    maximum: list = field(default_factory=lambda: list(MAX_RULES))
    mean: list = field(default_factory=lambda: list(MEAN_RULES))
    roles: list = field(default_factory=lambda: list(ROLES))
    feet: list = field(default_factory=lambda: list(FEET))
    columns: list = field(default_factory=lambda: list(ROSTER_COLUMNS))


def _between(x: Column, lo: float, hi: float) -> Column:
    return F.coalesce((x >= F.lit(lo)) & (x <= F.lit(hi)), F.lit(False))


def _rule(rule_id: str, observed: Column, success: Column) -> tuple[str, Column]:
    return rule_id, F.struct(
        F.lit(rule_id).alias("rule_id"),
        observed.cast("double").alias("observed"),
        F.coalesce(success, F.lit(False)).alias("success"),
    )


def _schema_rules(df: DataFrame, suite: Suite) -> list[tuple[str, Column]]:
    """Rules decided by the schema alone: column order and type families."""
    names = [c for c in df.columns if c not in BOOKKEEPING_COLUMNS]
    order_ok = names == suite.columns
    out = [_rule("column_order", F.lit(1.0 if order_ok else 0.0), F.lit(order_ok))]
    types = {f.name: f.dataType for f in df.schema.fields}
    for col, family in suite.types:
        ok = col in types and isinstance(types[col], _FAMILIES[family])
        out.append(_rule(f"type:{col}", F.lit(1.0 if ok else 0.0), F.lit(ok)))
    return out


def rule_results(df: DataFrame, leagues: DataFrame, group_cols: list[str], suite: Suite | None = None, kind: str = "") -> DataFrame:
    """Evaluate the suite per group in one aggregation pass.

    ``df`` is a staged roster (batches keyed by ``load_id``, or current rows
    keyed by ``season``). League membership comes from a left join to the
    catalogue, so the allowed set is data, not code. With ``kind``, only rules
    whose id begins with it are evaluated, and nothing else is aggregated.
    """
    suite = suite or Suite()
    known = leagues.select("league", F.lit(True).alias("_league_known"))
    data = df.join(known, "league", "left")
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for col, _ in suite.not_null:
        aggs.append(F.count(col).alias(f"_nn_{col}"))
    for col, _, _ in suite.unique_ratio:
        aggs.append(F.count_distinct(col).alias(f"_ud_{col}"))
        aggs.append(F.count(col).alias(f"_un_{col}"))
    aggs.append(F.count_if(F.col("league").isNotNull() & F.col("_league_known").isNull()).alias("_in_league"))
    aggs.append(F.count_if(F.col("role").isNotNull() & ~F.col("role").isin(*suite.roles)).alias("_in_role"))
    aggs.append(F.count_if(F.col("foot").isNotNull() & ~F.col("foot").isin(*suite.feet)).alias("_in_foot"))
    for col, _, _ in suite.minimum:
        aggs.append(F.min(col).alias(f"_min_{col}"))
    for col, _, _ in suite.maximum:
        aggs.append(F.max(col).alias(f"_max_{col}"))
    for col, _, _ in suite.mean:
        aggs.append(F.avg(F.col(col).cast("double")).alias(f"_mean_{col}"))
    wide = data.groupBy(*group_cols).agg(*aggs)

    rows = F.col("_rows")
    lo, hi = suite.row_bounds
    rules = [_rule("row_count", rows, _between(rows, lo, hi))]
    for col, share in suite.not_null:
        obs = F.col(f"_nn_{col}").cast("double") / rows.cast("double")
        rules.append(_rule(f"not_null:{col}", obs, obs >= F.lit(share)))
    for col, a, b in suite.unique_ratio:
        obs = F.try_divide(F.col(f"_ud_{col}").cast("double"), F.col(f"_un_{col}").cast("double"))
        rules.append(_rule(f"unique_ratio:{col}", obs, _between(obs, a, b)))
    for col in ("league", "role", "foot"):
        obs = F.col(f"_in_{col}")
        rules.append(_rule(f"in_set:{col}", obs, obs == 0))
    for col, a, b in suite.minimum:
        obs = F.col(f"_min_{col}")
        rules.append(_rule(f"min:{col}", obs, _between(obs, a, b)))
    for col, a, b in suite.maximum:
        obs = F.col(f"_max_{col}")
        rules.append(_rule(f"max:{col}", obs, _between(obs, a, b)))
    for col, a, b in suite.mean:
        obs = F.col(f"_mean_{col}")
        rules.append(_rule(f"mean:{col}", obs, _between(obs, a, b)))
    rules.extend(_schema_rules(df, suite))
    return wide.select(*group_cols, F.inline(F.array(*[rule for name, rule in rules if name.startswith(kind)])))


def verdicts(results: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: failed rule count, their ids in ascending order, and the verdict."""
    failed = F.when(~F.col("success"), F.col("rule_id"))
    return results.groupBy(*group_cols).agg(
        F.count_if(~F.col("success")).cast("int").alias("failed_rules"),
        F.array_sort(F.collect_list(failed)).alias("failed_rule_ids"),
        F.bool_and("success").alias("passed"),
    )


def batch_gate(staged: DataFrame, leagues: DataFrame, suite: Suite | None = None) -> tuple[DataFrame, DataFrame]:
    """Rule results and the per-batch gate ``(load_id, season, rows, failed_rules, failed_rule_ids, passed)``."""
    results = rule_results(staged, leagues, ["load_id"], suite)
    return results, gate_from_results(staged, results)


def gate_from_results(staged: DataFrame, results: DataFrame) -> DataFrame:
    """Per-batch gate from (possibly stored) rule results plus each batch's season and size."""
    facts = staged.groupBy("load_id").agg(F.min("season").alias("season"), F.count(F.lit(1)).alias("rows"))
    return facts.join(verdicts(results, ["load_id"]), "load_id", "inner").select(
        "load_id", "season", "rows", "failed_rules", "failed_rule_ids", "passed"
    )


# Row-level rules: each names what a single row breaks.
ROW_REQUIRED = ["name", "team", "league", "player_transfermarkt_id", "player_picture_url", "updated_on", "season"]


def row_rule_breaks(staged: DataFrame, leagues: DataFrame, suite: Suite | None = None) -> DataFrame:
    """Every staged row with ``broken`` (rule names, ascending) and ``quarantined``."""
    suite = suite or Suite()
    known = leagues.select("league", F.lit(True).alias("_league_known"))
    data = staged.join(known, "league", "left")
    checks_ = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in ROW_REQUIRED]
    checks_ += [
        F.when(F.col("_league_known").isNull(), F.lit("league")),
        F.when(F.col("role").isNotNull() & ~F.col("role").isin(*suite.roles), F.lit("role")),
        F.when(F.col("foot").isNotNull() & ~F.col("foot").isin(*suite.feet), F.lit("foot")),
        F.when(F.col("age").isNotNull() & ~F.col("age").between(10, 63), F.lit("age")),
        F.when(F.col("height").isNotNull() & ~F.col("height").between(30, 500), F.lit("height")),
        F.when(F.col("market_value").isNotNull() & (F.col("market_value") < 0), F.lit("market_value")),
    ]
    broken = F.array_sort(F.array_compact(F.array(*checks_)))
    marked = data.withColumn("broken", broken).drop("_league_known")
    return marked.withColumn("quarantined", F.size("broken") > 0)


# Reference SQL (DuckDB) for the per-batch checks and the gate, default suite.


def _rule_sql(ctes: str = STAGED_ROSTER_CTES, source: str = "staged", key: str = "load_id") -> str:
    """Reference SQL for the suite over ``source``, one group per ``key``; ends with CTE ``rule_rows``."""
    nn = ",\n".join(
        f"  ('not_null:{c}', count({c})::DOUBLE / count(*), count({c})::DOUBLE / count(*) >= {m})"
        for c, m in NOT_NULL_RULES
    )
    ur = ",\n".join(
        f"  ('unique_ratio:{c}', count(DISTINCT {c})::DOUBLE / nullif(count({c}), 0),"
        f" coalesce(count(DISTINCT {c})::DOUBLE / nullif(count({c}), 0) BETWEEN {a} AND {b}, false))"
        for c, a, b in UNIQUE_RATIO_RULES
    )
    roles = ", ".join("'" + r.replace("'", "''") + "'" for r in ROLES)
    feet = ", ".join("'" + f + "'" for f in FEET)
    mins = ",\n".join(
        f"  ('min:{c}', min({c}), coalesce(min({c}) BETWEEN {a} AND {b}, false))" for c, a, b in MIN_RULES
    )
    maxs = ",\n".join(
        f"  ('max:{c}', max({c}), coalesce(max({c}) BETWEEN {a} AND {b}, false))" for c, a, b in MAX_RULES
    )
    means = ",\n".join(
        f"  ('mean:{c}', avg({c}), coalesce(avg({c}) BETWEEN {a} AND {b}, false))" for c, a, b in MEAN_RULES
    )
    types = ",\n".join(f"  ('type:{c}', 1.0, true)" for c, _ in TYPE_RULES)
    lo, hi = ROW_COUNT_BOUNDS
    return f"""WITH {ctes},
per_batch AS (
  SELECT {key}, unnest([
  ('row_count', count(*)::DOUBLE, count(*) BETWEEN {lo} AND {hi}),
  ('column_order', 1.0, true),
{nn},
{ur},
  ('in_set:league', count(*) FILTER (WHERE league IS NOT NULL AND league NOT IN (SELECT league FROM leagues))::DOUBLE,
     count(*) FILTER (WHERE league IS NOT NULL AND league NOT IN (SELECT league FROM leagues)) = 0),
  ('in_set:role', count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ({roles}))::DOUBLE,
     count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ({roles})) = 0),
  ('in_set:foot', count(*) FILTER (WHERE foot IS NOT NULL AND foot NOT IN ({feet}))::DOUBLE,
     count(*) FILTER (WHERE foot IS NOT NULL AND foot NOT IN ({feet})) = 0),
{mins},
{maxs},
{means},
{types}
  ]) AS r FROM {source} GROUP BY {key}
),
rule_rows AS (SELECT {key}, r[1] AS rule_id, r[2]::DOUBLE AS observed, r[3] AS success FROM per_batch)"""


RULE_RESULTS_SQL = _rule_sql() + "\nSELECT * FROM rule_rows"

QUALITY_GATE_SQL = (
    _rule_sql()
    + """,
b AS (SELECT load_id, min(season) AS season, count(*) AS rows FROM staged GROUP BY load_id)
SELECT b.load_id, b.season, b.rows, count(*) FILTER (WHERE NOT r.success)::INTEGER AS failed_rules,
       coalesce(list_sort(list(r.rule_id) FILTER (WHERE NOT r.success)), []) AS failed_rule_ids,
       bool_and(r.success) AS passed
FROM b JOIN rule_rows r USING (load_id) GROUP BY b.load_id, b.season, b.rows"""
)


def rule_kind_sql(prefix: str) -> str:
    """Reference SQL for one rule kind."""
    cond = f"rule_id LIKE '{prefix}%'" if prefix.endswith(":") else f"rule_id = '{prefix}'"
    return _rule_sql() + f"\nSELECT * FROM rule_rows WHERE {cond}"


CHECK_COLUMN_ORDER_SQL = rule_kind_sql("column_order")
CHECK_ROW_COUNT_SQL = rule_kind_sql("row_count")
CHECK_NOT_NULL_SQL = rule_kind_sql("not_null:")
CHECK_UNIQUE_RATIO_SQL = rule_kind_sql("unique_ratio:")
CHECK_TYPES_SQL = rule_kind_sql("type:")
CHECK_IN_SET_SQL = rule_kind_sql("in_set:")
CHECK_MIN_SQL = rule_kind_sql("min:")
CHECK_MAX_SQL = rule_kind_sql("max:")
CHECK_MEAN_SQL = rule_kind_sql("mean:")

RECORD_QUARANTINE_SQL = (
    "WITH "
    + STAGED_ROSTER_CTES
    + f""",
q AS (SELECT s.load_id, s.player_transfermarkt_id, s.team, s.season, list_sort(list_filter([
  CASE WHEN s.name IS NULL THEN 'null:name' END,
  CASE WHEN s.team IS NULL THEN 'null:team' END,
  CASE WHEN s.league IS NULL THEN 'null:league' END,
  CASE WHEN s.player_transfermarkt_id IS NULL THEN 'null:player_transfermarkt_id' END,
  CASE WHEN s.player_picture_url IS NULL THEN 'null:player_picture_url' END,
  CASE WHEN s.updated_on IS NULL THEN 'null:updated_on' END,
  CASE WHEN s.season IS NULL THEN 'null:season' END,
  CASE WHEN l.league IS NULL THEN 'league' END,
  CASE WHEN s.role IS NOT NULL AND s.role NOT IN ({", ".join("'" + r + "'" for r in ROLES)}) THEN 'role' END,
  CASE WHEN s.foot IS NOT NULL AND s.foot NOT IN ({", ".join("'" + f + "'" for f in FEET)}) THEN 'foot' END,
  CASE WHEN s.age IS NOT NULL AND NOT (s.age BETWEEN 10 AND 63) THEN 'age' END,
  CASE WHEN s.height IS NOT NULL AND NOT (s.height BETWEEN 30 AND 500) THEN 'height' END,
  CASE WHEN s.market_value IS NOT NULL AND s.market_value < 0 THEN 'market_value' END
  ], lambda x: x IS NOT NULL)) AS broken
  FROM staged s LEFT JOIN leagues l ON l.league = s.league)
SELECT load_id, player_transfermarkt_id, team, season, broken, len(broken) > 0 AS quarantined FROM q"""
)
